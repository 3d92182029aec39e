"""Split text files into records without forcing any file through a single task.

Most files have one record per line and only need Spark's text reader. For the rest, Spark's
multi-line readers are not splittable and abandon the remainder of a file after one corrupt record.
Those files are instead read in splits as small fragments, and running sums locate record boundaries.

Records of any size stay intact. An unclosed quote or brace corrupts only its own record.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskclock.errors import RejectedRecordsError
from deskclock.functions.numbers import DECIMAL_PATTERN
from deskclock.functions.times import parse_time
from deskclock.operators.keys import union_all
from deskclock.operators.ordered import (
    OrderedGroups,
    lead_value,
    max_before,
    last_non_null_before,
    min_after,
    position,
    lag_value,
    running_sum,
)
from deskclock.operators.skew import join_dimension
from deskclock.session import local_table
from deskclock.sources import records
from deskclock.sources.folders import get_extension, source_table, list_supported_files
from deskclock.sources.landing import Landing
from deskclock.storage.files import escape_glob, join
from deskclock.storage.scratch import materialize

_FILE_ORDER = ["split_start", "read_order"]

# Matches a quote after an opening brace that cannot end a string, so the brace is not inside one.
_FIRST_KEY_PATTERN = r'^\s*+"(?!\s*+[,:}\]])'
_UP_TO_LAST_BRACE_PATTERN = rf'^(?:(?:{records.JSON_STRING_PATTERN}|[^"}}]++)*+\}})*+'
_ARRAY_ELEMENT_PATTERN = rf"(?=\S)(?:{records.JSON_STRING_PATTERN}|\[(?:{records.JSON_STRING_PATTERN}|[^\]])*+|[^,])++"


def read_folder(
    spark: SparkSession,
    folder: str,
    subpath: str = "",
    where: Column | None = None,
    header: bool | None = None,
) -> Landing:
    """Read the files from :func:`list_supported_files` into a :class:`Landing`, skipping blank lines.

    ``where`` filters files by ``file_path`` or ``source_table`` before reading. ``header`` specifies
    whether CSV files have a header row; by default this is detected per file.
    """
    folder = str(folder)
    file_parts = list_supported_files(spark, folder, subpath)
    if where is not None:
        listing = [(path, source_table(path)) for path in file_parts]
        selected = local_table(
            spark, listing, "file_path string, source_table string"
        ).where(where)
        file_parts = {
            row.file_path: file_parts[row.file_path] for row in selected.collect()
        }
    parts = [
        (path, source_table(path), uri)
        for path, uris in file_parts.items()
        for uri in uris
    ]
    schema = "file_id bigint, file_path string, source_table string, uri string"
    files = local_table(
        spark, [(file_id, *part) for file_id, part in enumerate(parts)], schema
    )

    def read_by_extension(separator: str, *extensions: str) -> DataFrame | None:
        paths = [
            join(folder, path)
            for path in file_parts
            if get_extension(path) in extensions
        ]
        return _read_fragments(spark, paths, separator, files) if paths else None

    bodies = [files.select("file_id", F.lit("").alias("body")).limit(0)]
    file_metadata = files.withColumn("header_line", F.lit(None).cast("string"))
    if lines := read_by_extension("\n", "csv"):
        rows, headers = _separate_headers(*_assemble_csv_records(lines), header)
        file_metadata = materialize(files.join(headers, "file_id", "left"))
        bodies.append(rows)
    if lines := read_by_extension("\n", "jsonl", "ndjson"):
        bodies.append(
            lines.select("file_id", _strip_carriage_return("text").alias("body"))
        )
    if json_fragments := read_by_extension("{", "json"):
        bodies.append(_assemble_json_records(materialize(json_fragments), files))
    non_blank_df = union_all(bodies).where(_is_non_blank("body"))
    records_df = non_blank_df.withColumn("record_id", F.monotonically_increasing_id())
    return Landing(file_metadata.drop("uri"), records_df, folder)


def _read_fragments(
    spark: SparkSession, paths: Sequence[str], separator: str, files: DataFrame
) -> DataFrame:
    patterns = [escape_glob(path) for path in paths]
    fragments = spark.read.text(
        patterns, lineSep=separator, recursiveFileLookup=True
    ).select(
        F.regexp_replace("_metadata.file_path", r"^[^/]*(?://[^/]*)?", "").alias("uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("text"),
    )
    return join_dimension(fragments, files.select("uri", "file_id"), ["uri"]).drop(
        "uri"
    )


def _strip_carriage_return(text: Column | str) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def _is_non_blank(text: str) -> Column:
    return F.col(text).rlike(r"[^ \r\n]")


def _assemble_csv_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``body`` of every CSV record and the ``first`` record of each file.

    If no line in a file leaves a quote open, each line is a record and no shuffle is needed.
    """
    text, first = F.col("text"), F.col("first")

    def first_line_where(condition: Column) -> Column:
        return F.min_by(text, F.when(condition, F.struct(*_FILE_ORDER)))

    # A first line that only opens a quoted name has no delimiter, so also use the closing line.
    continuation = F.when(records.may_end_inside_quotes(first), F.col("rest"))
    files = lines.groupBy("file_id").agg(
        first_line_where(_is_non_blank("text")).alias("first"),
        first_line_where(records.may_close_quoted_field(text)).alias("rest"),
        F.bool_or(records.may_end_inside_quotes(text)).alias("has_breaks"),
    )
    delimiter = records.detect_delimiter(F.concat_ws("", first, continuation)).alias(
        "delimiter"
    )
    files = materialize(files.select("file_id", "first", "has_breaks", delimiter))
    lines = join_dimension(lines, files.drop("first"), ["file_id"])
    bodies = lines.where("not has_breaks").select("file_id", text.alias("body"))
    first_records = files.where("not has_breaks").select("file_id", first)
    if not files.where("has_breaks").isEmpty():
        flagged = materialize(_flag_ambiguous_lines(lines.where("has_breaks")))
        merged = materialize(
            _merge_quoted_lines(flagged.where("in_doubt").drop("in_doubt"))
        )
        single_line_records = flagged.where("not in_doubt").select("file_id", text)
        bodies = bodies.union(single_line_records).union(
            merged.select("file_id", "body")
        )
        first_merged = (
            merged.where(_is_non_blank("body"))
            .groupBy("file_id")
            .agg(F.min_by("body", "start"))
        )
        first_records = materialize(first_records.union(first_merged))
    return (
        bodies.withColumn("body", _strip_carriage_return("body")),
        first_records.withColumn("first", _strip_carriage_return(first)),
    )


def _prepend_open_quote(text: Column) -> Column:
    return F.concat(F.lit('"'), _strip_carriage_return(text))


def _stays_inside_quotes(text: Column, delimiter: Column) -> Column:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    can_be_closed = records.is_csv_record(
        F.concat(_prepend_open_quote(text), F.lit('"')), delimiter
    )
    ends_inside = records.ends_inside_quotes(_prepend_open_quote(text), delimiter)
    return ~text.contains('"') | ends_inside & can_be_closed


def _flag_ambiguous_lines(lines: DataFrame) -> DataFrame:
    """Flag lines that may belong to a multi-line record as ``in_doubt``, without a shuffle.

    Some lines end outside quotes regardless of their initial quote state. The lines after one in
    the same split are standalone records, up to the next line that may open a quote.
    """

    def flag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_index = np.arange(len(batch))
            file_id, split_start, read_order, may_open, stays_inside = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ["file_id", *_FILE_ORDER, "may_open", "stays_inside"]
            )
            is_boundary = np.diff(read_order, prepend=-1) != 1
            is_boundary[1:] |= (np.diff(file_id) != 0) | (np.diff(split_start) != 0)
            last_ambiguous = np.maximum.accumulate(
                np.where(may_open | is_boundary, row_index, 0)
            )
            last_closed = np.maximum.accumulate(
                np.where(may_open | stays_inside, -1, row_index)
            )
            is_ambiguous = pa.array(np.append(-1, last_closed)[:-1] < last_ambiguous)
            output_batch = batch.drop_columns(["may_open", "stays_inside"])
            yield output_batch.append_column("in_doubt", is_ambiguous)

    text = F.col("text")
    delimiter = F.col("delimiter")
    flags = {
        "may_open": records.ends_inside_quotes(text, delimiter),
        "stays_inside": _stays_inside_quotes(text, delimiter),
    }
    schema = f"{lines.schema.toNullable().toDDL()}, in_doubt boolean"
    return lines.withColumns(flags).mapInArrow(flag_batches, schema)


def _merge_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge lines into CSV records by tracking the quote state across lines.

    Each line preserves, toggles or overwrites the state. A quote only counts as open if the next
    line that would terminate its record is a well-formed ending.
    """
    text = F.col("text")
    delimiter = F.col("delimiter")
    stays_inside = F.col("stays_inside")
    flip = F.col("flip")
    flips = F.col("flips")
    closing_line = F.when(~stays_inside, F.struct("fragment", "ends_well"))
    opens = records.ends_inside_quotes(text, delimiter) & F.col(
        "ending.ends_well"
    ).eqNullSafe(True)
    state_reset = F.when(
        F.col("opens") == stays_inside, stays_inside.cast("int") + flips
    )
    ordered = (
        OrderedGroups.of(lines, ["file_id"], _FILE_ORDER)
        .with_columns(
            stays_inside=_stays_inside_quotes(text, delimiter),
            ends_well=records.is_csv_record(_prepend_open_quote(text), delimiter),
        )
        .scan(fragment=position())
        .scan(ending=min_after(closing_line, "fragment"))
        .with_columns(opens=opens)
        .with_columns(flip=(F.col("opens") & ~stays_inside).cast("int"))
        .scan(flips=running_sum("flip"))
        .scan(last_set=last_non_null_before(state_reset))
    )
    starts_outside = (F.coalesce("last_set", F.lit(0)) + flips - flip) % 2 == 0
    return _merge_fragments(ordered, F.when(starts_outside, F.col("fragment")), "\n")


def _separate_headers(
    bodies: DataFrame, first_records: DataFrame, header: bool | None
) -> tuple[DataFrame, DataFrame]:
    """Return the data records and each file's ``header_line``.

    The first record is detected as data if it contains a number or timestamp, and has one in
    exactly the columns that mostly hold them. Columns are then named ``column0``, ``column1``, etc.
    """

    def is_number_or_time(field: Column) -> Column:
        return field.rlike(DECIMAL_PATTERN) | parse_time(field).isNotNull()

    first = F.col("first")
    delimiter = F.col("delimiter")
    field = F.col("field")
    names = records.parse_csv_fields(first, delimiter)
    first_records = materialize(
        first_records.withColumn(
            "delimiter", records.detect_delimiter(first)
        ).withColumn(
            "in_doubt",
            F.lit(header is None) & F.exists(names, is_number_or_time).eqNullSafe(True),
        )
    )
    is_first = F.col("body") == first
    cells = (
        join_dimension(bodies, first_records, ["file_id"])
        .where(is_first | F.col("in_doubt"))
        .select(
            "*", F.posexplode_outer(records.parse_csv_fields(F.col("body"), delimiter))
        )
        .withColumnRenamed("col", "field")
    )

    def is_mostly_typed(condition: Column) -> Column:
        return (
            F.avg(
                F.when(condition & (field != ""), is_number_or_time(field).cast("int"))
            )
            > 0.5
        )

    column_stats = cells.groupBy(*first_records.columns, "pos").agg(
        F.count_if(is_first).alias("copies"),
        (is_mostly_typed(is_first) != is_mostly_typed(~is_first))
        .eqNullSafe(True)
        .alias("stands_out"),
    )
    is_data = F.lit(header is False) | F.col("in_doubt") & ~F.bool_or("stands_out")
    aggregates = F.max("copies").alias("copies"), is_data.alias("is_data")
    header_stats = materialize(
        column_stats.groupBy(*first_records.columns).agg(*aggregates)
    )
    default_names = F.transform(
        names, lambda _, index: F.concat(F.lit("column"), index)
    )
    default_header = F.call_function("array_join", default_names, delimiter)
    header_line = F.when(F.col("is_data"), default_header).otherwise(first)
    # Filter out every record equal to the first, then add back the copies that are not the header.
    copies = F.array_repeat(
        first, (F.col("copies") - (~F.col("is_data")).cast("int")).cast("int")
    )
    remaining = (
        join_dimension(bodies, first_records, ["file_id"])
        .where(~is_first)
        .select("file_id", "body")
    )
    data = remaining.union(header_stats.select("file_id", F.explode(copies)))
    return data, header_stats.select("file_id", header_line.alias("header_line"))


def _assemble_json_records(fragments: DataFrame, files: DataFrame) -> DataFrame:
    """Reassemble JSON array elements or concatenated objects from text split at opening braces.

    An object starts a record unless it is a member value or is nested in balanced brackets.
    Objects in an unclosed list are indistinguishable from records, so such a file is rejected.
    """
    text = F.col("text")
    depth = F.col("depth")
    min_depth = F.col("lowest")
    is_enclosed = depth > F.greatest(
        -F.col("deepest_dip"), F.least(min_depth, "lowest_later")
    )
    is_top_level = F.col("opens") & ~is_enclosed
    starts_record = (F.col("fragment") == 1) | is_top_level & (
        F.col("sign_before") != ":"
    )
    end_offset = F.when(
        min_depth <= F.col("start.depth"), F.col("offset") + F.col("closed_length")
    )
    merged = materialize(
        _merge_fragments(
            _add_nesting_depth(
                OrderedGroups.of(fragments, ["file_id"], _FILE_ORDER)
            ).scan(
                deepest_dip=max_before(-F.least(min_depth, depth)),
                lowest_later=min_after(min_depth, "fragment"),
                sign_before=lag_value(
                    F.right(F.rtrim(text, F.lit(" \t\r\n")), F.lit(1))
                ),
            ),
            F.when(starts_record, F.struct("fragment", "offset", depth)),
            "{",
            F.min(end_offset).alias("end"),
            F.bool_or(is_top_level & (F.col("sign_before") == "[") & (depth > 0)).alias(
                "is_unclear"
            ),
        )
    )
    if invalid_file := files.join(
        merged.where("is_unclear"), "file_id", "left_semi"
    ).first():
        raise RejectedRecordsError(
            f"{invalid_file.file_path} has a list of objects that never closes"
        )

    is_prefix = F.col("start.fragment") == 1
    length_to_end = F.when(is_prefix, 0).otherwise(F.col("end") - F.col("start.offset"))
    length = F.coalesce(length_to_end, F.length(F.rtrim("body", F.lit(", \t\r\n"))))
    record = F.when(~is_prefix, F.concat(F.lit("{"), F.left("body", length)))
    other_elements = F.regexp_extract_all(
        F.substr("body", length + 1), F.lit(_ARRAY_ELEMENT_PATTERN), 0
    )
    values = F.array_prepend(other_elements, record)
    return merged.select("file_id", F.explode(values).alias("body"))


def _add_nesting_depth(fragments: OrderedGroups) -> OrderedGroups:
    """Strip the outer array brackets and add nesting depth columns to each fragment.

    ``opens`` is true if the fragment's opening brace is outside a string. ``depth`` is the depth
    before the fragment and ``lowest`` is the minimum depth within it. ``closed_length`` is the
    distance from its ``offset`` to its last closing brace.
    """
    text = F.col("text")
    quotes = F.col("quotes")
    in_string = F.col("in_string")
    is_first = F.col("fragment") == 1
    is_last = F.isnull("has_next")
    without_opening = F.when(
        is_first, F.regexp_replace(text, r"^\s*+\[", "")
    ).otherwise(text)
    without_closing = F.when(
        is_last, F.regexp_replace(text, r"\]\s*+\z", "")
    ).otherwise(text)
    # A truncated string leaves an unmatched quote, so restart the count at each object's first key.
    quotes_before = F.col("quotes_so_far") - quotes
    restart = F.when(is_first | text.rlike(_FIRST_KEY_PATTERN), quotes_before)
    requoted = F.when(in_string, F.concat(F.lit('"'), text)).otherwise(text)
    brackets = F.regexp_replace(
        requoted, rf'(?s){records.JSON_STRING_PATTERN}?|[^"\[\]}}]++', ""
    )
    bracket_array = F.regexp_extract_all(brackets, F.lit("."), 0)

    def update_depth(acc: Column, bracket: Column) -> Column:
        delta = F.when(bracket == "[", 1).otherwise(-1)
        return F.array(acc[0] + delta, F.least(acc[1], acc[0] + delta))

    initial_depth = F.col("opens").cast("int")
    return (
        fragments.scan(fragment=position(), has_next=lead_value(F.isnotnull("text")))
        .with_columns(text=without_opening)
        .with_columns(text=without_closing)
        .with_columns(
            quotes=F.regexp_count(F.regexp_replace(text, r"\\.", ""), F.lit('"'))
        )
        .scan(quotes_so_far=running_sum(quotes), offset=running_sum(F.length(text) + 1))
        .scan(last_restart=last_non_null_before(restart))
        .with_columns(
            in_string=(quotes_before - F.coalesce(restart, "last_restart")) % 2 == 1
        )
        .with_columns(
            opens=~in_string & ~is_first,
            offset=F.col("offset") - F.length(text),
            closed_length=F.length(
                F.regexp_extract(requoted, _UP_TO_LAST_BRACE_PATTERN, 0)
            )
            - in_string.cast("int"),
        )
        .with_columns(
            walk=F.aggregate(
                bracket_array, F.array(initial_depth, initial_depth), update_depth
            )
        )
        .scan(depth=running_sum(F.col("walk")[0]))
        .with_columns(depth=F.col("depth") - F.col("walk")[0])
        .with_columns(lowest=F.col("depth") + F.col("walk")[1])
    )


def _merge_fragments(
    fragments: OrderedGroups, record_start: Column, separator: str, *aggregates: Column
) -> DataFrame:
    """Concatenate fragments into records with ``file_id``, ``start`` and ``body`` columns.

    ``record_start`` must be null for fragments that continue a record.
    """
    texts = F.sort_array(F.collect_list(F.struct("fragment", "text")))["text"]
    return (
        fragments.scan(start=last_non_null_before(record_start))
        .rows.withColumn("start", F.coalesce(record_start, "start"))
        .groupBy("file_id", "start")
        .agg(F.array_join(texts, separator).alias("body"), *aggregates)
    )
