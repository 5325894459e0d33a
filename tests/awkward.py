"""Small test tables in which nearly every value is an edge case. All data is synthetic and deliberately corrupted."""

from decimal import Decimal
from pathlib import Path
from random import Random

from pyspark.sql import SparkSession

from bidweave.periods import shift_hour
from bidweave.sources.literals import literal_rows
from bidweave.sources.tables import BID_LOG, CONVERSION_LOG, SCHEMAS
from tests.rows import (
    HOUR,
    time_after,
    bid,
    conversion,
    effect_row,
    impression,
    log_row,
)

# The last two sort differently by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    " a",
    "a\t",
    "null",
    "007",
    "7",
    'q"\\',
    "é",
    "é",
    "～",
    "\U0001f600",
]
PARTNERS = ["", " ", "007", "7", "a", "A", "a/b=c", "%41", "null", "*"]
TOKENS = [
    *(
        "a",
        "b=1",
        "c=x=y",
        "f=1.5",
        "g=",
        "h",
        " a",
        "a ",
        "A",
        "n'o",
        "'",
        "é",
        "～",
        "\U0001f600",
        "null",
        "x\ny",
    ),
    *(
        "",
        " ",
        "\t",
        "\x00",
        "\n",
        "\xa0",
        "=",
        "==",
        "=v",
        "d.e=1",
        "g$",
        "h#=1",
        "i|j",
        "k:1=2",
        "m''",
        "o=''",
        "$.",
    ),
]
TIMES = [
    "",
    "soon",
    "1709251200",
    " 709251200000",
    "١٧٠٩٢٥١٢٠٠٠٠٠",
    "0000000000001",
    "9999999999999",
]
PRICES = [
    "",
    "0",
    "12",
    "007",
    "999999999",
    "1000000000",
    "-5",
    "1.5",
    " 3",
    "${PRICE}",
]
DAYS = ["20240225", "20240228", "20240229", "20240301", "20240303", "20240304"]
HOURS = [
    shift_hour(HOUR, lag)
    for lag in (-26, -25, -24, -5, -4, -3, -1, 0, 0, 1, 3, 24, 25, 70)
]
# Lines are truncated only in these hours, so a strict-mode run still has data to publish.
MALFORMED_HOURS = {shift_hour(HOUR, -3), HOUR}
# Lines that start with a byte-order mark: matched and unmatched in a busy hour, and as the only line in an hour.
BOM_CONVERSIONS = [
    *(
        (HOUR, "\ufeff" + conversion(key))
        for key in ("marked", "marked", "without a bid")
    ),
    (HOUR, "\ufeff\ufeff"),
    *((shift_hour(HOUR, lag), "\ufeff" + conversion("marked")) for lag in (2, 10, 40)),
]


def write_tables(
    spark: SparkSession, output_dir: Path, tables: dict[str, list[tuple]]
) -> None:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        literal_rows(spark, tables.get(name, []), schema).coalesce(2).write.parquet(
            str(output_dir / f"{name}.parquet")
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows, including some duplicates, keyed by table name."""
    random = Random(seed)

    def generate_rows(make_row, count: int, *args) -> list[tuple]:
        rows = [make_row(random, *args) for _ in range(count)]
        return rows + random.choices(rows, k=count // 10)

    return {
        CONVERSION_LOG: generate_rows(_random_log_row, 500, _random_conversion)
        + [log_row(*line) for line in BOM_CONVERSIONS],
        BID_LOG: generate_rows(_random_log_row, 400, _random_impression)
        + [log_row(HOUR, "\ufeff" + impression(bid("marked")))],
        "effect_base": generate_rows(_random_effect_row, 1500, DAYS),
        "effect_restated": generate_rows(
            _random_effect_row, 12, ["20240229", "20240310"]
        ),
        "match_requests": _request_rows(
            [
                None,
                "",
                HOUR,
                f"{HOUR}\n",
                "2024030201",
                "2024030124",
                "2023022900",
                "20240301",
                "1999123123",
                "٢" * 10,
            ],
            [None, "", "0", "02", "23", "99", "100", "-1", " 2"],
        ),
        "rollup_requests": _request_rows(
            *[[None, "", "20240228", "20240229", "20240305", "20240230", "2024-3-1"]]
            * 2
        ),
    }


def _random_uuid(random: Random) -> str:
    return random.choice(
        [random.choice(EDGE_CASE_STRINGS), f"key{random.randrange(60)}", ""]
    )


def _random_user(random: Random) -> str:
    return random.choice(
        [random.choice(EDGE_CASE_STRINGS), f"user{random.randrange(80)}", "clone"]
    )


def _random_time(random: Random) -> str:
    timestamp_ms = (
        1709251200000
        + random.randrange(-20, 20) * 900_000
        + random.choice([-1, 0, 0, 1])
    )
    return random.choice(TIMES) if random.random() < 0.2 else str(timestamp_ms)


def _random_conversion(random: Random) -> str:
    event = random.choice(
        [
            "start",
            "start",
            "q1",
            "mid",
            "q3",
            "complete",
            "complete",
            "skip",
            "Start",
            "",
        ]
    )
    event_id = random.choice([*EDGE_CASE_STRINGS, *range(200)])
    line = conversion(
        _random_uuid(random),
        event,
        event_id,
        random.choice(EDGE_CASE_STRINGS[:4]),
        _random_time(random),
        _random_user(random),
    )
    return line + random.choice(["", "", "\x03tail", "\x00", "  "])


def _random_impression(random: Random) -> str:
    record = bid(
        _random_uuid(random),
        random.choice(
            [*["video"] * 6, "Video", "video ", "videos", "banner", "", None]
        ),
        random.choice([*EDGE_CASE_STRINGS[:3], "video"]),
        _random_time(random),
        _random_user(random),
        device_id=random.choice(
            [*EDGE_CASE_STRINGS[:3], *(f"user{i}" for i in range(300))]
        ),
        site=random.choice(EDGE_CASE_STRINGS[:4]),
        partner=random.choice(PARTNERS),
        campaign=random.choice(EDGE_CASE_STRINGS[:4]),
        price=random.choice(PRICES),
    )
    return impression(record) + random.choice(["", "", "\x03", "\x03" + bid("key1")])


def _random_log_row(random: Random, make_line) -> tuple:
    hour = random.choice(HOURS)
    line = make_line(random)
    if hour in MALFORMED_HOURS and random.random() < 0.4:
        line = line[: random.choice([0, random.randrange(len(line))])]
    delay = random.choice([*[1] * 30, -1, 2, 5, 24, 24, 40])
    return log_row(
        hour,
        line,
        time_after(hour, hours=delay, microseconds=random.choice([-1, 0, 1])),
    )


def _random_effect_row(random: Random, days: list[str]) -> tuple:
    def choose_nullable(values: list):
        return random.choice([None, *values])

    def maybe_corrupt(value: str):
        return (
            value if random.random() < 0.8 else choose_nullable(EDGE_CASE_STRINGS[:3])
        )

    pday = random.choice(days)
    measures = {
        name: choose_nullable([0, 0, 1, 2, -1])
        for name in ("unbid", "bid", "imp", "click", "reach")
    }
    measures["total_cost"] = choose_nullable(
        [Decimal(text) for text in ("0.00", "0.12", "-3.07", "9999999999999999.99")]
    )
    return effect_row(
        pday,
        random.choice(["00", "00", "08", "23"]),
        partner_id=random.choice(["7", choose_nullable(PARTNERS)]),
        pyid=choose_nullable([_random_user(random)] * 9),
        client_id=choose_nullable(["", "9", "10", *EDGE_CASE_STRINGS[-2:]]),
        campaign_division_id=maybe_corrupt("a"),
        sub_campaign_division_id=maybe_corrupt("b"),
        exe_campaign_division_id=maybe_corrupt("c"),
        sub_platform=maybe_corrupt("web"),
        pytags=choose_nullable(
            [",".join(random.choices(TOKENS, k=random.randrange(3)))] * 5
        ),
        loaded_at=time_after(
            f"{pday}00",
            days=random.choice([1, 1, 3, 5]),
            microseconds=random.choice([-1, 0]),
        ),
        **(measures if random.random() < 0.9 else {}),
    )


def _request_rows(
    first_args: list[str | None], second_args: list[str | None]
) -> list[tuple]:
    arg_pairs = [(first, second) for first in first_args for second in second_args]
    return [
        (request_id, time_after(HOUR, hours=2 + request_id % 3 * 24), *args)
        for request_id, args in enumerate(arg_pairs)
    ]
