"""Generate small test tables from edge-case values. All data, including the malformed CSV lines, is synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from cartcast.sources.event_csv import HEADER
from cartcast.sources.tables import CATALOG
from tests.support import create_arrow_table

STRING_VALUES = [
    *["acme", "Acme", "acme ", " acme", "", " ", "NA", "null", "=", "0417", "all"],
    *[
        'say "hi"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "back\\",
        "\\N",
        "#tag",
        "\ttab",
        "x" * 5000,
    ],
    *["z\u00fcri", "zu\u0308ri", "\uff5e", "\U0001f6d2", "\ufeffmarked"],
]
CATEGORIES = [
    "a.b",
    "a.b.c.d",
    "a.c",
    "A.b",
    "a",
    "a.",
    ".b",
    "a..c",
    "",
    ".",
    " a.b ",
    'q."r", s',
    "null.null",
]
EVENT_TYPES = (
    ["view"] * 4
    + ["cart"] * 8
    + ["purchase"] * 6
    + ["remove_from_cart", "View", "cart ", ""]
)
PRICES = [
    Decimal(text)
    for text in (
        "0",
        "0.01",
        "-5.50",
        "9.99",
        "10",
        "10.05",
        "250",
        "9999999999999999.99",
    )
]
TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2019, 9, 30, 23, 59, 59),
    datetime(2019, 10, 6, 2, 30),  # Falls in Sydney's daylight saving time gap.
    datetime(2019, 10, 15, 23, 59, 59, 999999),
    datetime(2019, 10, 16),
    datetime(2019, 10, 27, 12, 0, 0, 123456),
    datetime(2019, 11, 1),
    datetime(2019, 11, 5, 6),
]
SCORES = [
    0.0,
    -0.0,
    1.0,
    0.5,
    0.5,
    0.5 + 2**-53,
    1e-300,
    -0.1,
    1.5,
    float("nan"),
    float("inf"),
    None,
]
CLASSES = [0] * 10 + [1] * 8 + [None, 2, -1]

# Raw values that the parser must accept or reject, for each typed CSV field.
VALID_TIMES = [
    *[
        "2019-10-06 02:30:00 UTC",
        "2019-10-31 23:59:59 -08:00",
        "2019-10-01 00:10:00 +05:30",
    ],
    *[
        "2020-02-29 00:00:00 +18:00",
        "2019-10-07 23:45:00 -00:30",
        "1500-03-01 00:00:00 UTC",
        "",
    ],
]
INVALID_TIMES = [
    *[
        "2019-02-29 00:00:00 UTC",
        "2019-10-07 24:00:00 UTC",
        "2019-10-07 23:59:60 UTC",
        "2019-13-01 00:00:00 UTC",
    ],
    *[
        "2019-10-07 10:00:00",
        "2019-10-07 10:00:00 utc",
        "2019-10-07T10:00:00 UTC",
        "2019-10-7 10:00:00 UTC",
    ],
    *[
        "2019-10-07 10:00:00 +18:01",
        "2019-10-07 10:00:00 +05:60",
        "2019-10-07 10:00:00 UTC\u2028",
    ],
    *[" 2019-10-07 10:00:00 UTC", "0000-01-01 00:00:00 UTC", "soon"],
]
VALID_INTEGERS = [
    "7",
    "-7",
    "-0",
    "0" * 30 + "7",
    "9223372036854775807",
    "-9223372036854775808",
    "",
]
INVALID_INTEGERS = [
    "9223372036854775808",
    "+7",
    " 7",
    "7.0",
    "1e3",
    "\u0667",
    "-",
    "NA",
]
VALID_PRICES = ["5", "5.5", "-0.05", "9999999999999999.99", ""]
INVALID_PRICES = ["5.", ".5", "5.555", "12,50", "1" * 17, "1e2", "NaN"]
EDGE_CASE_LINES = [
    *[
        "",
        HEADER,
        HEADER + " ",
        "\ufeff" + HEADER,
        "   ",
        ",,,,,,,",
        ",,,,,,",
        ",,,,,,,,",
        "\x1b,,,,,,,",
    ],
    *[
        ',,,,"open,,,',
        ',,,,in"side,,,',
        ',,,,"closed"early,,,',
        ',,,, "padded",,,',
        ',,,,"a\\",,,',
    ],
    ',,,,"' + 'a"",' * 20_000 + '",,,',
]
FILE_NAMES = [
    "b.csv",
    "B.csv",
    "a 1+1=2 100%.csv",
    "_hidden.csv",
    "0417",
    "\u00fcber.csv",
]


def generate_tables(seed):
    """Generate random rows for every table, keyed by table name."""
    rng = random.Random(seed)
    event_seqs = rng.sample(range(-50, 5000), 700)
    events = [
        {"event_seq": seq, **_random_event_fields(rng)} for seq in event_seqs[:560]
    ]
    events += [{**rng.choice(events), "event_seq": seq} for seq in event_seqs[560:600]]
    return {
        "shop_events": events,
        "event_feed": _generate_change_feed(rng, events, event_seqs[600:]),
        "event_csv_lines": _generate_csv_lines(rng),
        "past_carts": [
            _random_cart(rng, cart_id) for cart_id in rng.sample(range(-127, 127), 200)
        ],
        "model_scores": _generate_model_scores(rng),
        "fold_scores": [
            (
                cart_id,
                rng.randrange(5),
                _score(rng),
                _score(rng),
                _score(rng),
                rng.choice(CLASSES),
            )
            for cart_id in range(120)
        ]
        + [(120, 9, 0.3, None, 0.3, 1)],
        "orders": [_random_order(rng) for _ in range(150)],
    }


def write(data_dir, tables):
    """Write all catalog tables to ``data_dir``. Those missing from ``tables`` are written empty."""
    for name, schema in CATALOG.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _random_event_fields(rng):
    user_id = rng.choice(
        [1, rng.randrange(40), rng.randrange(40), rng.choice([2**63 - 1, -(2**63), 2])]
    )
    fields = {
        "event_time": rng.choice(TIMES)
        + timedelta(seconds=rng.choice([0, rng.randrange(3600)])),
        "event_type": rng.choice(EVENT_TYPES),
        "product_id": rng.choice([1, 2, -3, 32767]),
        "category_code": rng.choice(CATEGORIES),
        "brand": rng.choice(STRING_VALUES),
        "price": (
            rng.choice(PRICES)
            if rng.random() < 0.3
            else Decimal(rng.randrange(2000)) / 100
        ),
        "user_id": user_id,
        "user_session": rng.choice(
            [
                f"{user_id}-a",
                f"{user_id}-a",
                f"{user_id}-A",
                f"{user_id}-a ",
                "shared",
                "",
            ]
        ),
    }
    return {
        name: None if rng.random() < 0.04 else value for name, value in fields.items()
    }


def _generate_change_feed(rng, events, new_event_seqs):
    feed = []
    for delivery_id in rng.sample(range(-20, 1000), 240):
        fields = _random_event_fields(rng)
        if rng.random() < 0.5:
            record = {"event_seq": rng.choice(new_event_seqs), **fields}
        else:
            record = rng.choice(events) | {
                name: fields[name]
                for name in rng.sample(list(fields), rng.randrange(4))
            }
        feed.append(
            {**record, "delivery_id": delivery_id, "received_at": rng.choice(TIMES)}
        )
    return feed


def _generate_csv_lines(rng):
    def make_field(valid_values, invalid_values=()):
        text = rng.choice(
            invalid_values if invalid_values and rng.random() < 0.15 else valid_values
        )
        must_quote = "," in text or '"' in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    single_line_values = [text for text in STRING_VALUES if "\n" not in text]
    lines = EDGE_CASE_LINES * 2
    for _ in range(500):
        fields = [
            make_field(VALID_TIMES, INVALID_TIMES),
            make_field(EVENT_TYPES),
            make_field(VALID_INTEGERS, INVALID_INTEGERS),
        ]
        fields += [
            make_field(CATEGORIES),
            make_field(single_line_values),
            make_field(VALID_PRICES, INVALID_PRICES),
        ]
        lines.append(
            ",".join(
                [
                    *fields,
                    make_field(VALID_INTEGERS, INVALID_INTEGERS),
                    make_field(single_line_values),
                ]
            )
        )
    line_ids = rng.sample(range(2**62, 2**62 + 9000), len(lines))
    single_line_files = [(-1, "blank.csv", ""), (-2, "marked.csv", "\ufeff" + HEADER)]
    return [
        (line_id, rng.choice(FILE_NAMES), line)
        for line_id, line in zip(line_ids, lines)
    ] + single_line_files


def _random_cart(rng, cart_id):
    return {
        "cart_id": cart_id,
        "brand": rng.choice(STRING_VALUES),
        "price": rng.choice([0.0, -0.0, -3.5, 0.1 + 0.2, 19.99, 1e-9, 1.5e18]),
        "event_weekday": rng.randrange(7),
        "category_code_level1": rng.choice(STRING_VALUES[:6]),
        "category_code_level2": rng.choice([None, "", "null", "b"]),
        "activity_count": rng.choice([0, 2, 10, -1, 2**31 - 1]),
        "rfm_label": rng.choice([None, "Lost", "Can’t Lose Them"]),
        "is_purchased": rng.randrange(2),
    }


def _score(rng):
    return rng.choice(SCORES) if rng.random() < 0.4 else round(rng.random(), 2)


def _generate_model_scores(rng):
    rows = []
    for cart_id in range(40):
        label = rng.randrange(2)
        for feature_set in ("with_rfm", "without_rfm", "With_rfm ", ""):
            for model in ("gbm", "logistic", "stacked", "007", "a/b=c"):
                actual = label if rng.random() < 0.8 else rng.choice(CLASSES)
                row = (
                    cart_id,
                    feature_set,
                    model,
                    _score(rng),
                    actual,
                    rng.choice(CLASSES),
                )
                rows += [row] * rng.choice([0, 1, 1, 1, 1, 2])
            rows.append((cart_id, feature_set, "one class", 0.25, 0, 0))
    return [
        *rows,
        (0, "lonely", "stacked", 0.5, 1, 0),
        (0, "unusable", "gbm", None, None, None),
    ]


def _random_order(rng):
    totals = [
        1.005,
        2.675,
        -0.005,
        1e16,
        -1e16,
        1e15,
        float("nan"),
        float("inf"),
        None,
        100.0,
        rng.random() * 90,
    ]
    return {
        "o_custkey": rng.choice([None, *range(30)]),
        "o_totalprice": rng.choice(totals),
        "o_orderdate": rng.choice([None, *TIMES]),
    }
