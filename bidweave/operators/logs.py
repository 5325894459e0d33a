"""Parse raw log lines into typed rows.

The decoders add columns to a log table and preserve its existing ones. They extract every known field;
the optimizer prunes the columns that a caller does not use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    size,
    when,
)

from bidweave.functions.clock import to_hour_number
from bidweave.functions.records import (
    FIELD_DELIMITER,
    SECTION_DELIMITER,
    SUBFIELD_DELIMITER,
    parse_digits,
    get_part,
    split_parts,
    get_subfield,
)

# Position of each value in a conversion line and in a bid, as (field index, subfield index).
CONVERSION_POSITIONS = {
    "event_id": (1, 0),
    "event": (1, 2),
    "platform": (1, 3),
    "event_ms": (1, 4),
    "uuid": (1, 13),
    "pyid": (2, 0),
    "device_id": (2, 1),
    "site": (5, 0),
    "page": (5, 1),
}
BID_POSITIONS = {
    "uuid": (1, 0),
    "platform": (1, 3),
    "bid_ms": (1, 4),
    "pyid": (2, 0),
    "device_id": (2, 1),
    "device_type": (3, 0),
    "site": (5, 0),
    "title": (5, 2),
    "partner_id": (6, 0),
    "campaign_division_id": (6, 2),
    "adslot_type": (7, 1),
    "ad_seconds": (7, 4),
    "paid_price": (8, 1),
}
BID_SECTION_INDEX = 1
ADSLOT_FIELD_INDEX = 7
VIDEO_SLOT_TYPE = "video"


def decode_conversions(log: DataFrame) -> DataFrame:
    """Decode each conversion line into its fields and ``hour`` number, with a rejection ``reason`` if truncated."""
    decoded = _with_positions(log, "line", CONVERSION_POSITIONS)
    return decoded.withColumns(
        {
            "hour": to_hour_number(),
            "event_ms": _parse_epoch_ms("event_ms"),
            "reason": when(size("fields") < 2, "no_field_1").when(
                isnull("uuid"), "no_sub_13"
            ),
        }
    ).drop("fields")


def decode_bids(log: DataFrame) -> DataFrame:
    """Decode each bid log line into its ``bid``, fields and ``bid_hour``, with a rejection ``reason`` if truncated."""
    decoded = _with_positions(
        log.withColumn("bid", extract_bid_section()), "bid", BID_POSITIONS
    )
    return decoded.withColumns(
        {
            "bid_hour": to_hour_number(),
            "bid_ms": _parse_epoch_ms("bid_ms"),
            "paid_price": parse_digits(col("paid_price"), 1, 9),
            "adslots": split_parts(
                get("fields", ADSLOT_FIELD_INDEX), SUBFIELD_DELIMITER
            ),
            "reason": when(isnull("bid"), "no_section_1").when(
                size("fields") <= ADSLOT_FIELD_INDEX, "no_field_7"
            ),
        }
    ).drop("fields")


def parse_conversions(log: DataFrame) -> DataFrame:
    """Parse the conversions that have a join key, even an empty one."""
    return filter_valid_lines(decode_conversions(log))


def parse_bids(log: DataFrame) -> DataFrame:
    """Parse the bids that have an ad slot field, regardless of slot type."""
    return filter_valid_lines(decode_bids(log))


def parse_video_bids(log: DataFrame, slot_type: str = VIDEO_SLOT_TYPE) -> DataFrame:
    """Parse the video bids used for matching. A substring prefilter drops most other lines before splitting."""
    return decode_bids(
        log.filter(col("line").contains(SUBFIELD_DELIMITER + slot_type))
    ).filter(is_video(slot_type))


def filter_valid_lines(decoded: DataFrame) -> DataFrame:
    """Return the decoded lines that have all required fields."""
    return decoded.filter(isnull("reason"))


def filter_rejected_lines(decoded: DataFrame) -> DataFrame:
    """Return the decoded lines that lack a required field, the complement of :func:`filter_valid_lines`."""
    return decoded.filter(isnotnull("reason"))


def extract_bid_section() -> Column:
    """Extract the bid section of a bid log line, or null if it is missing."""
    return get_part("line", SECTION_DELIMITER, BID_SECTION_INDEX)


def is_video(slot_type: str = VIDEO_SLOT_TYPE) -> Column:
    """Return whether a decoded bid has exactly the video slot type, or null if it has no slot type."""
    return col("adslot_type") == slot_type


def _parse_epoch_ms(col_name: str) -> Column:
    return parse_digits(col(col_name), 13, 13)


def _with_positions(
    df: DataFrame, record_col: str, positions: dict[str, tuple[int, int]]
) -> DataFrame:
    # The single-element explode blocks predicate pushdown, which would otherwise re-evaluate the split in filters.
    split_df = df.withColumn(
        "fields", explode(array(split_parts(record_col, FIELD_DELIMITER)))
    )
    return split_df.withColumns(
        {
            name: get_subfield("fields", *position)
            for name, position in positions.items()
        }
    )
