"""Small synthetic versions of all input tables, including edge cases and corrupt rows."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from riskscope.schema import FEATURES, SNAPSHOT_SCHEMA, TARGET
from tests.support import (
    INF,
    NAN,
    TEST_DAY,
    VALIDATION_DAY,
    csv_line,
    lock,
    score_log_row,
    snapshot,
    update,
    make_snapshots,
    write_table,
)

HOT_EMPLOYEE = "E00012"

_BAD_SCORES = [None, NAN, INF, -INF, -0.1, 1.5]
_SCORED_DAYS = [*[VALIDATION_DAY, TEST_DAY] * 4, date(2025, 3, 9), None]

SLOTS = [
    ("engagement_score", "", 50.0),
    ("age", "", 40.0),
    ("performance_score", "", 3.0),
    ("department", "Sales", 1.0),
    ("department", "", 0.0),
    ("department", "Closed", 0.0),
    ("job_level", "G2", 0.0),
]

# tree, node, left, right, slot, split value, cover, leaf value. Tree 1 splits on slot 0 twice.
NODES = [
    (0, 0, -1, -1, -1, 0.0, 100, -2.0),
    (1, 0, 1, 2, 0, 50.0, 100, 0.0),
    (1, 1, 3, 4, 0, 20.0, 60, 0.0),
    (1, 2, -1, -1, -1, 0.0, 40, -0.75),
    (1, 3, -1, -1, -1, 0.0, 25, 1.5),
    (1, 4, 5, 6, 3, 0.5, 35, 0.0),
    (1, 5, -1, -1, -1, 0.0, 28, 0.125),
    (1, 6, -1, -1, -1, 0.0, 7, 0.7),
    (2, 0, 1, 2, 1, 40.0, 100, 0.0),
    (2, 1, 3, 4, 2, 3.0, 55, 0.0),
    (2, 2, -1, -1, -1, 0.0, 45, -0.1),
    (2, 3, 5, 6, 4, 0.5, 30, 0.0),
    (2, 4, -1, -1, -1, 0.0, 25, 0.05),
    (2, 5, -1, -1, -1, 0.0, 20, 0.3),
    (2, 6, -1, -1, -1, 0.0, 10, -0.2),
]


def write_all(data_dir: Path) -> str:
    """Write all tables in random row order, splitting the larger ones across several files."""
    rng = random.Random(5)
    scores = _scores(rng)
    tables = {
        "employee_snapshots": _snapshots(),
        "snapshot_updates": _updates(rng),
        "snapshot_lines": _lines(),
        "model_scores": scores,
        "slot_attributions": _attributions(rng, scores),
        "model_registry": _registry(),
        "model_locks": _locks(),
        "feature_policy": _policy(),
        "feature_slots": _to_dicts(
            "slot feature category fill_value", _with_row_ids(SLOTS)
        ),
        "saved_trees": _to_dicts(
            "tree_no node_no left_no right_no slot split_value cover leaf_value", NODES
        ),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        num_files = 3 if len(rows) > 100 else 1
        for file_index in range(num_files):
            write_table(data_dir, name, rows[file_index::num_files])
    return str(data_dir)


def _to_dicts(column_names: str, rows) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def _with_row_ids(rows) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _snapshots() -> list[dict]:
    boundary_dates = [
        date(2025, 12, 31),
        date(2026, 1, 1),
        date(2026, 3, 31),
        date(2026, 4, 1),
    ]
    days = [*boundary_dates, date(2026, 6, 30), date(2026, 7, 1), None]
    texts = [" Sales", "Café", "Café", "a\\b", "two\r\nlines", "～", "\U0001f600"]
    return [
        *make_snapshots(360),
        *(
            snapshot(f"day {n}", snapshot_date=day, **{TARGET: n % 2})
            for n, day in enumerate(days)
        ),
        *(
            snapshot(f"text {n}", department=text, location=text)
            for n, text in enumerate(texts)
        ),
        snapshot(
            "", engagement_score=0.0, termination_reason="x" * 5000, **{TARGET: 1}
        ),
        snapshot(
            "e00001", engagement_score=100.0, final_pay_indicator=0, **{TARGET: 0}
        ),
    ]


def _scores(rng: random.Random) -> list[dict]:
    """Generate score log rows, including duplicates, invalid values and a hot key.

    Models 1, 2 and 3 have continuous, discrete and constant scores respectively. Model 4 has a
    single class, model 5 has very few rows, and model 9 is missing from the registry.
    """
    model_specs = {
        1: (900, lambda label: min(1.0, rng.random() * 0.4 + 0.1 * label)),
        2: (
            400,
            lambda label: rng.choice(
                [-0.0, 0.0, 0.05, 0.125, 0.2, 0.5, 0.5 + label / 2]
            ),
        ),
        3: (400, lambda label: 0.125),
        4: (80, lambda label: rng.random()),
        5: (3, lambda label: rng.random()),
        9: (150, lambda label: round(rng.random(), 2)),
    }
    rows = []
    for model_id, (num_rows, score_fn) in model_specs.items():
        for _ in range(num_rows):
            label = int(model_id != 4 and rng.random() < 0.25)
            row = score_log_row(
                rng.choice([1, 1, 1, -1, 10**15]) * len(rows),
                label if rng.random() < 0.9 else rng.choice([None, None, 2, -1]),
                score_fn(label) if rng.random() < 0.95 else rng.choice(_BAD_SCORES),
                model_id=model_id,
                employee_id=rng.choice(
                    [HOT_EMPLOYEE, *[f"E{rng.randrange(400):05d}"] * 2]
                ),
                snapshot_date=rng.choice(_SCORED_DAYS),
                scored_at=datetime(2026, 3, 1, 23, 30)
                + timedelta(days=rng.randrange(4) * 40),
            )
            rows.append(row)
    hot_key_row = score_log_row(10**6, 1, 0.3, employee_id=HOT_EMPLOYEE)
    return [*rows, *rng.sample(rows, 100), *[hot_key_row] * 900]


def _updates(rng: random.Random) -> list[dict]:
    employee_ids = [
        None,
        "new",
        *[HOT_EMPLOYEE] * 8,
        *(f"E{n:05d}" for n in range(0, 400, 20)),
    ]
    rows = [
        update(
            update_id,
            rng.choice(employee_ids),
            day=rng.randrange(1, 5),
            snapshot_date=rng.choice([VALIDATION_DAY, TEST_DAY, None]),
            department=rng.choice(["Sales", "", None]),
            age=rng.choice([None, 40, 41]),
            engagement_score=rng.choice(
                [0.0, 20.0, 50.0, 70.0, 100.0, 100.5, NAN, None]
            ),
            **{TARGET: rng.choice([0, 0, 1, None, 9])},
        )
        for update_id in range(120)
    ]
    return [*rows, *rng.sample(rows, 20), *[rows[0]] * 60]


def _lines() -> list[dict]:
    lines = [
        ",".join(SNAPSHOT_SCHEMA.names),
        csv_line("A", age="31"),
        csv_line("A", age="+32", department='"say ""hi"", \\"'),
        csv_line("A", age="3.0"),
        csv_line(
            '"B"', department='""', location=" padded ", overtime_hours_90d="-1.5E2"
        ),
        csv_line("C", snapshot_date="2025-02-30"),
        csv_line("D", department='"open'),
        csv_line("F", performance_score="NaN"),
        csv_line("G", engagement_score="101"),
        csv_line(""),
        csv_line("H") + ",",
        "",
    ]
    rows = [
        (line_id, "hr.csv", line_id + 1, line) for line_id, line in enumerate(lines)
    ]
    return _to_dicts("line_id file_name line_no line_text", rows)


def _attributions(rng: random.Random, scores: list[dict]) -> list[dict]:
    invalid_arrays = [
        None,
        [],
        [0.5],
        *([value] * len(SLOTS) for value in (None, NAN, INF, -INF)),
    ]
    model_ids = {
        row["score_id"]: row["model_id"] for row in scores if row["model_id"] in (1, 2)
    }
    rows = [
        (score_id, model_id, [rng.choice([0.0, 0.25, -0.25, 0.5, -1.0]) for _ in SLOTS])
        for score_id, model_id in list(model_ids.items())[::2]
    ]
    rows += [(-(10**6) - n, 1, values) for n, values in enumerate(invalid_arrays)]
    return _to_dicts("score_id model_id slot_values", [*rows, *rows[::10]])


def _registry() -> list[dict]:
    models = [
        (1, "spring", "boosting", '{"trees": 100}'),
        (2, "spring", "logistic", '{"cut off'),
        (3, "spring", "prevalence", None),
        (4, "summer", "logistic", ""),
        (6, "summer", "boosting", "{}"),
        (5, "autumn", "forest", "{}"),
    ]
    rows = [(*model, datetime(2026, 1, 1)) for model in models]
    return _to_dicts("model_id study family settings registered_at", rows)


def _locks() -> list[dict]:
    return [
        lock(1, locked_at=datetime(2026, 3, 20)),
        lock(2, status="locked_before_final_test"),
        lock(3, test_used_for_selection=None),
        lock(4),
        lock(5, operating_threshold=NAN),
        lock(6, operating_threshold=0.0),
        lock(7, operating_threshold=12.5, locked_at=datetime(2026, 3, 30)),
        lock(9, operating_threshold=0.5),
    ]


def _policy() -> list[dict]:
    entries = [(name, "ALLOWED", None) for name in (*FEATURES[1:], "shoe_size")]
    entries += [
        (TARGET, "TARGET", "the label"),
        ("termination_date", "EXCLUDED_LEAKAGE", "late"),
    ]
    return _to_dicts("column_name policy reason", entries)
