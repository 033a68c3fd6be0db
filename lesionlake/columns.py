"""Column names, class names and split filters shared across tables."""

NUMERIC_COLUMNS = ("age", "distance", "length_mm", "width_mm")

CATEGORICAL_COLUMNS = (
    "is_control",
    "body_site",
    "gender",
    "fitzpatrick",
    "ethnicity",
    "race",
    "impression_1",
    "impression_2",
    "impression_3",
)

# Categorical columns in the ordinal feature vector, in the order that saved models expect.
ORDINAL_COLUMNS = (
    "gender",
    "fitzpatrick",
    "body_site",
    "ethnicity",
    "race",
    "impression_1",
    "impression_2",
    "impression_3",
)

# Columns of the metadata sheet.
SHEET_COLUMNS = (
    "record_id",
    "melanoma",
    "folder",
    "file_name",
    *NUMERIC_COLUMNS,
    *CATEGORICAL_COLUMNS,
)

# Maps column names to their alternative headers in workbooks and CSV exports.
HEADER_ALIASES = {"length_mm": "length_(mm)", "width_mm": "width_(mm)"}

# Class names, indexed by label.
CLASS_NAMES = ("no melanoma", "melanoma")

TRAIN_FILTER = "split = 'train'"
VAL_FILTER = "split = 'val'"
TEST_FILTER = "split = 'test'"
HOLDOUT_FILTER = "split IN ('val', 'test')"
