"""Small tables consisting mostly of edge cases. All patients, paths and notes are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

from lesionlake.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tests.tables import add_rows

NAN, INF = float("nan"), float("inf")
NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

LABELS = [
    "yes",
    "no",
    " YES\t",
    f"{NO_BREAK}No",
    "1",
    "0",
    "True",
    f"false{WIDE_SPACE}\n",
    "1.0",
    "",
    "maybe",
    None,
]
NUMBERS = ["2", " 2.5 ", "+.5", "7.", "-1E2", f"{NO_BREAK}3"]
NOT_NUMBERS = ["6f", "6d", "3,5", "NaN", "inf", "1e999", ".", "", "٣", None]
WORDS = [
    "a",
    "A",
    "a ",
    "",
    "nan",
    "missing",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "ｚ",
    "😀",
    'x,"y"\r\nz',
    "\\",
    None,
]
FOLDERS = [
    "ward",
    " ward/ ",
    "./ward",
    "ward\\left",
    "",
    " ",
    None,
    "images",
    ".",
    "gone",
]
NAMES = [
    "a.jpg",
    " b.PNG\t",
    "c.d.tif",
    "Ü.bmp",
    "_e.jpeg",
    "./f.tiff",
    "note.txt",
    "",
    None,
    ".",
    "gone.jpg",
]
FILES = [
    *(
        "a.jpg",
        "ward/a.jpg",
        "ward/left/a.jpg",
        "Ward/A.JPG",
        "images/b.PNG",
        "data/ward/b.PNG",
        "img/ward/c.d.tif",
    ),
    *(
        "image/c.d.tif",
        "images/images/Ü.bmp",
        "z/ü.BMP",
        "release/_e.jpeg",
        "imgs/f.tiff",
        "ward/note.txt",
        "README",
    ),
    *("data", "x/.png", "x/ a.jpg", "😀/g.png", "ｚ/g.png"),
]
PATHS = [
    *(
        "ward/a.jpg",
        "/old/a.jpg",
        "C:\\old\\A.jpg",
        "b.jpg",
        "q/c.d.png",
        "c.d",
        "Ü.BMP",
        "note.txt",
        "ward/note.txt",
    ),
    *(
        "old/README",
        "ward/",
        "",
        None,
        "g",
        ".jpg",
        " a.jpg",
        'we,"ird"\r\n.jpg',
        "a.jpg ",
        "#1\r.jpg",
    ),
]
RUNS = [
    (1, "a", 1, 0.5),
    (2, "a", 1, 0.7),
    (3, None, 2, -1.0),
    (99, "unused", 2, 1.0),
    (4, "b", None, 1.0),
]
SCORES = [
    0.0,
    -0.0,
    1.0,
    0.5,
    0.05,
    0.7,
    0.3,
    0.955,
    0.96,
    0.025,
    1e-30,
    -0.5,
    1.5,
    3e38,
    NAN,
    INF,
    -INF,
    None,
]
LOGITS = [0.0, 0.0, 1.0, 1.0, -2.5, 800.0, -800.0, NAN, INF, None]


def write_edge_case_tables(
    data_dir: Path, checkpoint_layers: list[dict], seed: int = 7
) -> str:
    rng = random.Random(seed)
    examples = {
        i: (rng.choice(["train", "train", "val", "test"]), int(rng.random() < 0.35))
        for i in range(-3, 90)
    }
    return add_rows(
        data_dir,
        lesion_records=[_make_sheet_row(rng, row_id) for row_id in range(400)],
        photo_files=[(path, None, _random_timestamp(rng)) for path in FILES],
        split_rows=[_make_example(rng, i, *examples[i]) for i in examples if i < 80],
        photo_frames=[
            (1, 1, 2, bytes(6)),
            (2, 0, 0, b""),
            (3, None, 1, bytes(3)),
            (4, 2**31 - 1, 2**31 - 1, bytes(3)),
        ],
        feature_maps=_with_skewed_duplicates(rng, _make_feature_maps(rng, examples)),
        view_scores=_with_skewed_duplicates(rng, _make_view_scores(rng, examples)),
        epoch_logits=_with_skewed_duplicates(rng, _make_epoch_logits(rng, examples)),
        trial_history=[_make_log_row(rng, log_id) for log_id in range(-5, 600)],
        model_runs=RUNS,
        checkpoint_layers=checkpoint_layers,
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(days=rng.randrange(3))


def _with_skewed_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate a sample of rows and add skew by repeating one row until it is about a third of the table."""
    rows = [*rows, *rng.sample(rows, len(rows) // 10), *[rows[0]] * (len(rows) // 2)]
    rng.shuffle(rows)
    return rows


def _make_sheet_row(rng: random.Random, row_id: int) -> dict:
    return {
        "row_id": row_id,
        "record_id": rng.choice(
            ["all", "all", "ALL", "", None, f"p{row_id // 9}", f"p{row_id // 9}"]
        ),
        "melanoma": rng.choice(LABELS),
        "folder": rng.choice(FOLDERS),
        "file_name": rng.choice(NAMES),
        **{column: rng.choice(NUMBERS + NOT_NUMBERS) for column in NUMERIC_COLUMNS},
        **{column: rng.choice(WORDS) for column in CATEGORICAL_COLUMNS},
        "distance": "15 cm",
    }


def _make_example(rng: random.Random, example_id: int, split: str, label: int) -> dict:
    return {
        "example_id": example_id,
        "split": split,
        "record_id": "all",
        "true_label": label,
        "image_path": None if split == "val" else rng.choice(PATHS),
        "age": rng.choice(
            [rng.uniform(-5, 90), rng.uniform(-5, 90), NAN, INF, -INF, None]
        ),
        "distance": (
            rng.choice([NAN, None])
            if split == "train"
            else rng.choice([1.0, 4.0, None])
        ),
        "length_mm": rng.choice([0.25, None]) if split == "train" else 3.0,
        "width_mm": (
            None if split == "val" else rng.choice([0.0, -0.0, 1.0, 2.0, 500.0])
        ),
        **{
            column: rng.choice(WORDS if split == "train" else [*WORDS, "unseen"])
            for column in CATEGORICAL_COLUMNS
        },
    }


def _make_feature_maps(rng: random.Random, examples: dict) -> list[tuple]:
    maps = []
    for example_id, branch, view_no in product(examples, ("whole", "crop"), (0, 1, 2)):
        values = [rng.uniform(0, 2) for _ in range(16 * rng.choice([1, 3]))]
        invalid_maps = [
            None,
            [],
            values[1:],
            [*values[1:], None],
            [NAN, *values[1:]],
            [INF, -INF, *values[2:]],
        ]
        if rng.random() < 0.7:
            maps.append(
                (
                    example_id,
                    branch,
                    view_no,
                    rng.choice(invalid_maps) if rng.random() < 0.25 else values,
                )
            )
    return maps


def _make_view_scores(rng: random.Random, examples: dict) -> list[tuple]:
    scores = []
    views_by_run = {
        1: (0, 1),
        2: (-1, 0, 7, 8, 16),
        3: (0,),
        4: (0,),
        5: (0,),
        6: (1,),
        7: (0,),
    }
    for (run_id, view_nos), (example_id, (split, label)) in product(
        views_by_run.items(), examples.items()
    ):
        for view_no in view_nos:
            score = rng.choice([rng.choice(SCORES), rng.random() * 0.7 + 0.3 * label])
            if (
                rng.random() < 0.9
                and not (run_id == 5 and (label or split == "test"))
                and (run_id != 7 or label)
            ):
                scores.append(
                    (
                        run_id,
                        example_id,
                        view_no,
                        split,
                        label,
                        0.7 if run_id == 4 else score,
                        _random_timestamp(rng),
                    )
                )
    return scores


def _make_epoch_logits(rng: random.Random, examples: dict) -> list[tuple]:
    logits = []
    for batch_id in range(70):
        run_id = rng.randrange(3)
        epoch = rng.randint(1, 6)
        split = rng.choice(["train", "val"])
        for slot in range(rng.randint(1, 4)):
            example_id = rng.choice(list(examples))
            logit_pair = (
                [rng.choice(LOGITS) for _ in "01"]
                if rng.random() < 0.4
                else [rng.gauss(0, 2) for _ in "01"]
            )
            labels = (examples[example_id][1], rng.choice([0.0, 1.0, rng.random()]))
            logits.append(
                (batch_id, slot, run_id, epoch, split, example_id, *labels, *logit_pair)
            )
    return logits


def _make_log_row(rng: random.Random, log_id: int) -> tuple:
    trial_id = rng.choice([0, 0, 1, rng.randrange(2, 30)])
    values = (
        [0.0, NAN, None, -2.0]
        if trial_id == 1
        else [0.0, 0.5, 0.5, NAN, INF, None, round(rng.random(), 1)]
    )
    return (
        log_id,
        trial_id,
        rng.randint(1, 40),
        *[rng.choice(values) for _ in range(7)],
        _random_timestamp(rng),
    )
