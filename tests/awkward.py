"""Small input tables covering edge cases. All VINs, labels, lines and payloads are synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_REAL = pa.float64()
_TIME = pa.timestamp("us")
_CANDIDATE = {
    "vectorizer": _TEXT,
    "learning_rate": _REAL,
    "depth": _INT,
    "iterations": _INT,
}
_RECORD = {"vin": _TEXT, "make": _TEXT, "model": _TEXT, "year": _INT, "body": _TEXT}

SCHEMAS = {
    "vin_records": {"record_id": _LONG, **_RECORD, "reported_at": _TIME},
    "feed_lines": {"file_name": _TEXT, "line_no": _LONG, "line": _TEXT},
    "training_pairs": {"pair_id": _LONG, "vin": _TEXT, "model": _TEXT},
    "predict_requests": {"request_id": _LONG, "received_at": _TIME, "payload": _TEXT},
    "served_responses": {
        "response_id": _LONG,
        "run_id": _TEXT,
        "served_at": _TIME,
        "reply": pa.struct({"vins": pa.list_(_TEXT), "predictions": pa.list_(_TEXT)}),
    },
    "training_runs": {
        "run_id": _TEXT,
        "experiment": _TEXT,
        "label_name": _TEXT,
        "started_at": _TIME,
        "status": _TEXT,
        "n_splits": _INT,
        "grid": pa.struct(
            {name: pa.list_(dtype) for name, dtype in _CANDIDATE.items()}
        ),
    },
    "inner_scores": {
        "run_id": _TEXT,
        "outer_fold": _INT,
        "inner_fold": _INT,
        **_CANDIDATE,
        "accuracy": _REAL,
    },
    "outer_scores": {
        "run_id": _TEXT,
        "outer_fold": _INT,
        **_CANDIDATE,
        "accuracy": _REAL,
    },
    "label_mappings": {"stage": _INT, "old_label": _TEXT, "new_label": _TEXT},
    "label_groups": {
        "group_id": _LONG,
        "label_name": _TEXT,
        "group_label": _TEXT,
        "members": pa.list_(_TEXT),
    },
    "wmi_makes": {"wmi": _TEXT, "make": _TEXT},
    "label_tree": {"node": _TEXT, "parent": _TEXT},
}

CUTOFF = datetime(2024, 6, 1)
HOT_VIN = "QKAZWA1C4KG6XXXXX"

_SHORT_VINS = ["", " ", "QK", "QKA", "QKAZ", "QKAZW", "UNKNOWN"]
_NEAR_DUPLICATE_VINS = [HOT_VIN.lower(), f" {HOT_VIN}", f"{HOT_VIN} ", "QVEYYYYYYY"]
# The full-width letter sorts before the emoji by code point, but after it in UTF-16.
_NON_ASCII_VINS = ["QKA🚗🚗A1C4K", "QKAＡＡA1C4K", "QKAÄВ€A1C4", "🚗🚗🚗🚗🚗"]
_SPACED_VINS = ["QKAZ \t A1C", "QKAZ\tA1\nC4", "QKA       ", "QKAZ  A1"]
_PUNCTUATED_VINS = ['QKA > 0:"<', "QKA\\'{}[],", "QMB" + "pasted text " * 200]
EDGE_CASE_VINS = (
    _SHORT_VINS
    + _NEAR_DUPLICATE_VINS
    + _NON_ASCII_VINS
    + _SPACED_VINS
    + _PUNCTUATED_VINS
)

MODELS = [
    "Anvo",
    "anvo",
    "Anvo ",
    "Anvo S",
    "TORV4",
    "TORV-4",
    "Torv 4",
    "Torv Range",
    "",
    "17",
    "Ａ",
    "🚗",
    "Loop A",
]

_PLAIN_LINES = [
    "V1,Korvane,Anvo,2014,suv",
    "V3",
    ",",
    ",,,,",
    ",,,,,",
    "",
    " ",
    "vin,make,model,year,body",
]
_QUOTED_LINES = [
    'V2,"Kor,vane","An""vo",14,""',
    '""',
    '""""',
    '"a",',
    '"a","b"',
    'V7,"' + 'a ""b"", ' * 5000 + '"',
]
_MALFORMED_LINES = [
    '"',
    '"""',
    'V4,"open',
    'V4,mid"dle',
    'V4,"closed"after',
    'V4, "spaced"',
]
_NULL_LINES = [
    "NA,N/A,n/a,NaN,nan",
    'NULL,"null",None,<NA>,#N/A',
    "na, NA,Null, 2014,none",
]
_YEARS = [
    "2014.0",
    "02014",
    "0007.0",
    "2014.5",
    "2014.00",
    "-14",
    "٢٠١٤",
    '"2014"',
    "MY16",
]
LINES = (
    _PLAIN_LINES
    + _QUOTED_LINES
    + _MALFORMED_LINES
    + _NULL_LINES
    + [f"V🚗,a\\,b,{year},c\t" for year in _YEARS]
)

HEADERS = [
    "vin,make,model,year,body",
    "body,year,note,model,make,vin",
    '"vin","make","model","year","body"',
    "vin,model",
    "VIN,make,make,year,body",
    "",
    '"vin,make',
]

_VALID_PAYLOAD = '{"vins": [{"vin": "A"}]}'
PAYLOADS = {
    "malformed": [
        *[
            None,
            "",
            " ",
            "null",
            "[]",
            "{}",
            '{"vins": null}',
            '{"vins": "A"}',
            '{"vins": {"vin": "A"}}',
        ],
        *[
            _VALID_PAYLOAD + trailing
            for trailing in (" x", "{}", "]}", ', "x": 1', '], "x": [1')
        ],
        *[
            _VALID_PAYLOAD[:-1],
            f"[{_VALID_PAYLOAD}]",
            _VALID_PAYLOAD.replace('"', "'"),
            _VALID_PAYLOAD.replace("vins", "VINS"),
        ],
    ],
    "empty_list": ['{"vins": []}'],
    "bad_vin": [
        *[
            f'{{"vins": [{item}]}}'
            for item in ('"A"', '[{"vin": "A"}]', "null", "{}", '{"VIN": "A"}')
        ],
        *[
            f'{{"vins": [{{"vin": "A"}}, {{"vin": {vin}}}]}}'
            for vin in ("17", "true", '["A"]', '""', "null")
        ],
    ],
    "accepted": [
        '{"vins": [{"vin": " "}]}',
        '{"vins": [{"vin": "17"}, {"vin": "null"}, {"vin": "17"}]}',
        ' {"error": 1, "body": [], "vins": [{"ref": {"vin": 1}, "v\\u0069n": "QKA\\ud83d\\ude97\\n\\""}]}\n',
    ],
}


def _make_vehicle_tables(rng):
    prefixes = rng.choices(["QKA", "QVE", "QZZ"], k=150)
    vins = EDGE_CASE_VINS + [
        prefix + "".join(rng.choices("AB1Y", k=8)) for prefix in prefixes
    ]
    timestamps = [
        None,
        CUTOFF - timedelta(microseconds=1),
        *(CUTOFF - timedelta(days=days) for days in range(-2, 6)),
    ]
    makes = ["Korvane", "KORVANE", "Veltrano", ""]
    years = [0, 9, 14, 2014, -1]
    bodies = ["suv", "SUV", "", "coupé"]
    label_options = (makes, MODELS, years, bodies)
    base_labels = {
        vin: [rng.choice(values) for values in label_options]
        for vin in [*vins, HOT_VIN, None]
    }

    def add_noise(value, options):
        return rng.choices([value, None, rng.choice(options)], [10, 8, 1])[0]

    def make_record(record_id):
        vin = HOT_VIN if rng.random() < 1 / 3 else rng.choice([*vins, None, None, None])
        return (
            record_id,
            vin,
            *map(add_noise, base_labels[vin], label_options),
            rng.choice(timestamps),
        )

    def make_reply():
        arrays = [
            rng.choices([*options, None], k=rng.randrange(5))
            for options in ([*vins, HOT_VIN], MODELS)
        ]
        return rng.choices(
            [dict(zip(("vins", "predictions"), arrays)), {"vins": arrays[0]}, None],
            [12, 1, 1],
        )[0]

    record_ids = [*rng.sample(range(-500, 2000), 900), 2**62, -(2**62)]
    pairs = [
        (pair_id, vin := rng.choice(vins), base_labels[vin][1])
        for pair_id in rng.sample(range(-99, 900), 400)
    ]
    pairs += [
        (1000 + n, vin, rng.choice(MODELS)) for n, vin in enumerate(EDGE_CASE_VINS)
    ] + [(2000, "QZZ99", "Rare")]
    responses = [(n, f"run{n % 4}", CUTOFF, make_reply()) for n in range(300)] + [
        (300, "silent", CUTOFF, None)
    ]
    payloads = [
        *sum(PAYLOADS.values(), []),
        json.dumps({"vins": [{"vin": vin} for vin in vins if vin]}),
    ]
    requests = [(n, CUTOFF, payload) for n, payload in enumerate(payloads)]
    files = {f"{n}.csv": [header, *LINES] for n, header in enumerate(HEADERS)} | {
        "bare.csv": HEADERS[:1]
    }
    return {
        "vin_records": [
            *map(make_record, record_ids),
            (5000, None, None, None, None, None, None),
        ],
        "training_pairs": pairs,
        "served_responses": responses + responses[::7],
        "predict_requests": requests + requests[::4],
        "feed_lines": [
            (name, 5 + 2 * n, line)
            for name, lines in files.items()
            for n, line in enumerate(lines)
        ],
    }


def _make_run_tables(rng):
    param_options = (["TF-IDF", "Bigrams", "bigrams"], [0.15, 0.05], [10, 8], [900, 10])
    accuracies = [
        None,
        float("nan"),
        -0.1,
        1.5,
        0.0,
        1.0,
        0.1,
        0.2,
        0.3,
        0.3 + 1e-12,
        0.7,
    ]

    def sample_values(values):
        return rng.choices([rng.choices([*values, None], k=3), [], None], [12, 1, 1])[0]

    def make_run(run_number):
        experiment = rng.choice(["baseline", "Baseline"])
        label = rng.choice(["model", "year"])
        status = rng.choice(["finished", "Finished", "failed", "running"])
        started_at = CUTOFF + timedelta(hours=rng.randrange(3))
        grid = dict(zip(_CANDIDATE, map(sample_values, param_options)))
        return (
            f"run{run_number}",
            experiment,
            label,
            started_at,
            status,
            rng.randrange(-1, 4),
            grid,
        )

    def make_score(n_fold_columns):
        fold_ids = [rng.randint(1, 3) for _ in range(n_fold_columns)]
        return (
            f"run{rng.randrange(33)}",
            *fold_ids,
            *map(rng.choice, param_options),
            rng.choice(accuracies),
        )

    inner = [make_score(2) for _ in range(1200)]
    outer = [make_score(1) for _ in range(120)]
    killed_run = (
        "lonely",
        "trial",
        "body",
        CUTOFF,
        "killed",
        1,
        dict.fromkeys(_CANDIDATE),
    )
    return {
        "training_runs": [*map(make_run, range(30)), killed_run],
        "inner_scores": inner + inner[::5],
        "outer_scores": outer + outer[::5],
    }


def _make_lookup_tables():
    stages = {
        0: {"Ａ": "Ignored"},
        1: {
            "TORV4": "TORV-4",
            "TORV-4": "Torv 4",
            "Anvo S": "Anvo",
            "": "Blank",
            "17": "",
        },
        2: {"Torv 4": "Torv Range", "Anvo": "Anvo", "anvo": "Anvo S"},
        3: {"Anvo": "Ignored"},
    }
    hierarchy = [
        ("Veltrano", None),
        ("Anvo", "Veltrano"),
        ("Anvo S", "Anvo"),
        ("anvo", "Anvo S"),
        ("", "Nowhere"),
    ]
    cycles = [
        ("Ａ", "Ａ"),
        ("Loop A", "Loop B"),
        ("Loop B", "Loop C"),
        ("Loop C", "Loop A"),
        ("17", "Loop B"),
    ]
    chain = [
        ("TORV4", "Level 0"),
        *((f"Level {n}", f"Level {n + 1}") for n in range(20)),
    ]
    return {
        "label_mappings": [
            (stage, *entry)
            for stage, entries in stages.items()
            for entry in entries.items()
        ],
        "label_groups": [
            (1, "body", "suv", ["SUV", "suv", "SUV", None]),
            (2, "body", "tall", ["suv", ""]),
            (3, "body", "none", []),
            (-4, "make", "Korvane", ["KORVANE", "suv"]),
            (5, "year", "2014", ["14"]),
            (6, "Model", "Anvo", ["anvo"]),
        ],
        "wmi_makes": [
            ("QKA", "Korvane"),
            ("QVE", "Veltrano"),
            ("QK", "Short"),
            ("UNK", "Other"),
            ("QH2", "Halvori"),
        ],
        "label_tree": hierarchy + cycles + chain,
    }


def make_edge_case_tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    return _make_vehicle_tables(rng) | _make_run_tables(rng) | _make_lookup_tables()


def write_part_file(base_dir, name, rows, part):
    """Write one Parquet part file to a table's directory."""
    schema = pa.schema(SCHEMAS[name])
    (base_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, base_dir / f"{name}.parquet" / f"part-{part}.parquet")


def write_tables(base_dir, tables, n_parts=3):
    """Write every input table as a directory of part files. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        for part in range(n_parts):
            write_part_file(base_dir, name, tables.get(name, [])[part::n_parts], part)
    return str(base_dir)
