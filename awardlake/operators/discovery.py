"""Schema discovery: profile the paths and value kinds in JSON records and infer their types.

A path has one step per nesting level. An object member is ``/`` followed by its key, with ``~``
escaped as ``~0`` and ``/`` as ``~1`` as in a JSON Pointer. Any array element is ``/~*``. The root
of the record has the empty path.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from awardlake.functions.json_text import (
    MAX_REGEX_DEPTH,
    RECORD_TYPE,
    MAX_SAFE_KEY_LENGTH,
    needs_fallback_parser,
)
from awardlake.functions.quoting import identifier
from awardlake.operators.records import (
    KNOWN_KEYS,
    RECORD_COLUMN,
    with_pushdown_barrier,
    field,
    split_and_parse,
    parse_fast_path,
    parse_fallback,
)
from awardlake.operators.second_look import FALLBACK_COLUMN, iter_with_fallback

log = logging.getLogger(__name__)

ARRAY_ELEMENT = "~*"

# The kind reported at the root path for a line that is not a valid record.
UNREADABLE = "unreadable"

# Sentinel used instead of a SQL type: a string column that keeps the original JSON text of numbers and containers.
VERBATIM = "as written"

# Non-numeric value kinds, keyed by the prefix of the type name that ``schema_of_variant`` returns.
_KINDS = {
    "STR": "string",
    "VOI": "null",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
}


def value_kind(value: Column, integers: bool = False) -> Column:
    """Return the JSON type of a variant. With ``integers``, 64-bit integers get their own kind."""
    kinds = _KINDS | {"BIG": "integer"} if integers else _KINDS
    kind_by_prefix = F.expr(
        "map("
        + ", ".join(f"'{prefix}', '{kind}'" for prefix, kind in kinds.items())
        + ")"
    )
    return F.coalesce(
        kind_by_prefix[F.substring(F.schema_of_variant(value), 1, 3)], F.lit("number")
    )


def _explode_members(records: DataFrame, *kept: str) -> DataFrame:
    """Explode records into top-level ``key`` and variant ``value`` rows, plus one null-key row per record."""
    root_entry = F.expr(
        "struct(CAST(NULL AS STRING) AS key, parse_json('{}') AS value)"
    )
    return records.select(
        *kept, F.inline(F.concat(F.array(root_entry), F.map_entries(RECORD_COLUMN)))
    )


def top_level_values(lines: DataFrame, *kept: str) -> DataFrame:
    """Return each member's ``key``, ``kind`` and ``is_empty`` (empty string) flag, plus one null-key row per record."""
    fast_path_df, fallback_df = (
        df.filter(F.isnotnull(RECORD_COLUMN)) for df in split_and_parse(lines, "line")
    )
    fast_path_members = with_pushdown_barrier(
        _explode_members(fast_path_df, *kept), "kind", value_kind(F.col("value"))
    )
    root_entry = (
        "named_struct('key', CAST(NULL AS STRING), 'kind', 'object', 'text', '')"
    )
    fallback_members = fallback_df.selectExpr(
        *kept,
        f"inline(array_append({FALLBACK_COLUMN}.members, {root_entry})) AS (key, kind, value)",
    )
    columns = (
        *kept,
        "key",
        "kind",
        "IF(kind = 'string', CAST(value AS STRING) = '', false) AS is_empty",
    )
    return fast_path_members.selectExpr(*columns).union(
        fallback_members.selectExpr(*columns)
    )


def _step(key: Column) -> Column:
    escaped = F.replace(
        F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
    )
    return F.concat(F.lit("/"), escaped)


def path_step_to_key(step: Column) -> Column:
    """Unescape a single-step path back to its object key."""
    escaped = F.substr(step, F.lit(2))
    return F.replace(
        F.replace(escaped, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
    )


def _node(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))


def _children(node: Column) -> Column:
    path, value = node["path"], node["value"]
    entries = F.map_entries(value.try_cast(RECORD_TYPE))
    elements = value.try_cast("ARRAY<VARIANT>")
    return F.coalesce(
        F.transform(
            entries, lambda entry: _node(F.concat(path, _step(entry.key)), entry.value)
        ),
        F.transform(
            elements,
            lambda item: _node(F.concat(path, F.lit(f"/{ARRAY_ELEMENT}")), item),
        ),
        F.array(),
    )


def _nested_labels(integers: bool) -> Column:
    """Return a label (kind concatenated with path) for every value below a record's top level, breadth-first."""

    def build_label(node: Column) -> Column:
        return F.concat(value_kind(node["value"], integers), node["path"])

    def visit_level(acc: Column, _: Column) -> Column:
        return F.struct(
            F.flatten(F.transform(acc["level"], _children)).alias("level"),
            F.concat(acc["labels"], F.transform(acc["level"], build_label)).alias(
                "labels"
            ),
        )

    members = F.transform(
        F.map_entries(RECORD_COLUMN), lambda entry: _node(_step(entry.key), entry.value)
    )
    first_level = F.flatten(F.transform(members, _children))
    initial_state = F.struct(
        first_level.alias("level"), F.array().cast("array<string>").alias("labels")
    )
    # The number of opening brackets bounds the nesting depth. Most records have only the outermost one.
    max_levels = F.least(
        F.regexp_count("line", F.lit(r"[\[{]")) - 1, F.lit(MAX_REGEX_DEPTH)
    )
    may_be_nested = F.col("line").contains("[") | (
        F.substring_index("line", "{", 2) != F.col("line")
    )
    return F.when(
        may_be_nested,
        F.aggregate(
            F.sequence(F.lit(1), max_levels),
            initial_state,
            visit_level,
            lambda acc: acc["labels"],
        ),
    )


def profile_paths(
    lines: DataFrame,
    by: Sequence[str] = (),
    integers: bool = False,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Compute ``value_count`` and ``line_count`` per ``path`` and ``kind``, at any nesting depth.

    Each record is parsed once and traversed map-side, so only counts are shuffled. The same parse
    is used to group root-path counts by the known ``fields``, which are null for all other paths.
    """
    fast_path_df, fallback_df = split_and_parse(
        lines.select(*by, "line"), "line", with_labels=True
    )
    fast_path_df = _label_lines(fast_path_df, by, integers, fields)
    fallback_df = _label_lines(fallback_df, by, integers, fields)
    return _count_labels(fast_path_df.unionByName(fallback_df), by, integers, fields)


def profile_in_turn(
    lines: DataFrame, by: Sequence[str], fields: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield partial ``profile_paths`` results (with integers) to be summed. Write each before requesting the next."""

    def build_profile(parsed_df: DataFrame) -> DataFrame:
        return _count_labels(
            _label_lines(parsed_df, by, True, fields), by, True, fields
        )

    return iter_with_fallback(
        lines.select(*by, "line"),
        needs_fallback_parser("line"),
        lambda df: build_profile(parse_fast_path(df, "line")),
        lambda df: build_profile(parse_fallback(df, "line", with_labels=True)),
    )


def _label_lines(
    parsed_df: DataFrame, by: Sequence[str], integers: bool, fields: Sequence[str]
) -> DataFrame:
    """Return each line's ``tally`` and ``labels``, plus its ``record`` if the labels omit top-level members."""
    root_kind = (
        F.when(F.isnull("error_type"), "object").otherwise(UNREADABLE).alias("kind")
    )
    tally = F.struct(
        root_kind, *[field("line", KNOWN_KEYS[name]).alias(name) for name in fields]
    ).alias("tally")
    if FALLBACK_COLUMN not in parsed_df.columns:
        return parsed_df.select(
            *by, tally, RECORD_COLUMN, _nested_labels(integers).alias("labels")
        )
    labels = F.col(f"{FALLBACK_COLUMN}.labels")
    if not integers:
        labels = F.transform(
            labels, lambda label: F.regexp_replace(label, "^integer", "number")
        )
    return parsed_df.select(
        *by,
        tally,
        F.lit(None).cast(RECORD_TYPE).alias(RECORD_COLUMN),
        labels.alias("labels"),
    )


def _count_labels(
    labelled_df: DataFrame, by: Sequence[str], integers: bool, fields: Sequence[str]
) -> DataFrame:
    # Explode into one row for the line, one per member, one per label and one per distinct label. The distinct
    # labels are needed because array elements repeat a label, which must count only once toward line_count.
    labels = F.coalesce("labels", F.array())
    root_placeholder = F.array(F.lit(None))
    keys = F.concat(root_placeholder, F.coalesce(F.map_keys(RECORD_COLUMN), F.array()))
    names = F.concat(keys, labels, F.array_distinct(labels))
    values = F.concat(root_placeholder, F.map_values(RECORD_COLUMN))
    entries = F.arrays_zip(
        names.alias("name"), F.coalesce(values, F.array()).alias("value")
    )
    entries_df = labelled_df.select(
        *by,
        "tally",
        (F.size(keys) + F.size(labels)).alias("values"),
        entries.alias("paired"),
    )
    exploded_df = entries_df.select(
        *by, "tally", "values", F.posexplode("paired").alias("place", "found")
    )

    is_line = F.col("place") == 0
    is_value = F.col("place") < F.col("values")
    member_kind = F.when(
        F.isnotnull("found.value"), value_kind(F.col("found.value"), integers)
    )
    counts_df = exploded_df.groupBy(
        *by,
        *[F.when(is_line, F.col("tally")[name]).alias(name) for name in fields],
        F.when(is_line, F.col("tally.kind")).otherwise(member_kind).alias("kind"),
        F.col("found.name").alias("name"),
    ).agg(
        F.count_if(is_value).alias("value_count"),
        F.count_if(~is_value).alias("line_count"),
    )

    label = F.nvl2("kind", F.concat_ws("", "kind", _step(F.col("name"))), "name")
    kind = F.substring_index(label, "/", 1)
    path = F.substr(label, F.length(kind) + 1)
    line_count = F.nvl2("kind", "value_count", "line_count")
    return counts_df.select(
        *by,
        *fields,
        path.alias("path"),
        kind.alias("kind"),
        "value_count",
        line_count.alias("line_count"),
    )


def path_depth(path: str = "path") -> Column:
    return F.regexp_count(path, F.lit("/"))


def infer_path_types(profile: DataFrame) -> DataFrame:
    """Infer each path's ``data_type`` and non-null count (``filled``) from a profile built with ``integers``.

    Nulls are ignored. Integers mixed with other numbers widen to double. Any other mix becomes
    string and is flagged ``is_mixed``.
    """
    has_value = ~F.col("kind").isin("null", UNREADABLE)
    paths_df = profile.groupBy("path").agg(
        F.array_join(
            F.sort_array(F.collect_set(F.when(has_value, F.col("kind")))), ","
        ).alias("kinds"),
        F.sum(F.when(has_value, F.col("value_count")).otherwise(0)).alias("filled"),
    )
    kinds = F.col("kinds")
    data_type = (
        F.when(kinds == "integer", "bigint")
        .when(kinds.isin("number", "integer,number"), "double")
        .when(kinds == "object", "struct")
        .when(kinds.isin("boolean", "array"), kinds)
        .otherwise("string")
    )
    is_mixed = (data_type == "string") & kinds.contains(",")
    return paths_df.select(
        "path", data_type.alias("data_type"), is_mixed.alias("is_mixed"), "filled"
    )


@dataclass(frozen=True)
class SchemaLimits:
    """Limits on schema inference. Values beyond them are preserved, and each affected path is logged.

    Spark processes schemas recursively, so a container at ``max_depth`` stays a JSON string. An object with
    more than ``max_fields`` keys, which are then likely to be IDs, becomes a map of strings. A schema that
    still exceeds ``max_paths`` paths raises an error instead of being collected to the driver in full.
    """

    max_depth: int = 64
    max_fields: int = 1_000
    max_paths: int = 200_000


def _select_schema_paths(types_df: DataFrame, limits: SchemaLimits) -> list[Row]:
    """Collect the rows of ``types_df`` that belong in the schema, typing very wide objects as ``map``."""
    within_depth_df = types_df.filter(path_depth().between(1, limits.max_depth))
    if (
        len(first_rows := within_depth_df.limit(limits.max_fields + 1).collect())
        <= limits.max_fields
    ):
        return first_rows
    by_parent = within_depth_df.groupBy(_ancestor_path(path_depth()).alias("wide"))
    wide_df = (
        by_parent.count()
        .filter((F.col("count") > limits.max_fields) & (F.col("wide") != ""))
        .select("wide")
    )
    ancestors = F.explode(
        F.transform(F.sequence(F.lit(1), path_depth()), _ancestor_path)
    ).alias("wide")
    descendants_df = within_depth_df.select("path", ancestors).join(
        wide_df, "wide", "semi"
    )
    pruned_df = within_depth_df.join(descendants_df, "path", "anti").join(
        wide_df, F.col("path") == F.col("wide"), "left"
    )
    rows = (
        pruned_df.withColumn("data_type", F.nvl2("wide", F.lit("map"), "data_type"))
        .limit(limits.max_paths + 1)
        .collect()
    )
    if len(rows) > limits.max_paths:
        raise ValueError(
            f"The records have over {limits.max_paths} paths, which is more than a table can have"
        )
    return rows


def _ancestor_path(level: Column) -> Column:
    """Return the path of the ancestor container whose children are at depth ``level``."""
    return F.call_function("substring_index", F.col("path"), F.lit("/"), level)


def build_record_schema(
    types_df: DataFrame, limits: SchemaLimits = SchemaLimits()
) -> dict[str, str]:
    """Map each top-level key to its SQL type, in code point order, from the output of ``infer_path_types``.

    An object with no keys, or with keys that are not valid struct field names, becomes a variant. If
    it is too deep for a variant or has a very long key, it stays a JSON string.
    """
    children, untyped_paths = defaultdict(dict), []
    for row in _select_schema_paths(types_df, limits):
        parent, _, step = row.path.rpartition("/")
        children[parent][step] = row

    def get_fields(path: str) -> dict[str, Row]:
        steps = children[path].items()
        return dict(
            sorted(
                (step.replace("~1", "/").replace("~0", "~"), row) for step, row in steps
            )
        )

    def mark_untyped(row: Row, sql_type: str, reason: str) -> str:
        log.warning("%.300s is typed as %s, since %s", row.path, sql_type, reason)
        untyped_paths.append(row.path)
        return sql_type

    def to_sql_type(row: Row) -> str:
        if row.data_type == "map":
            return mark_untyped(
                row, "map<string, string>", f"it has over {limits.max_fields} keys"
            )
        if (
            row.data_type in ("array", "struct")
            and row.path.count("/") == limits.max_depth
        ):
            return mark_untyped(
                row, "string", f"it lies {limits.max_depth} levels deep"
            )
        if row.data_type == "array":
            element = children[row.path].get(ARRAY_ELEMENT)
            return f"array<{to_sql_type(element) if element else 'variant'}>"
        if row.data_type != "struct":
            return row.data_type
        members = get_fields(row.path)
        prior_untyped_count = len(untyped_paths)
        if any(len(key) > MAX_SAFE_KEY_LENGTH for key in members):
            return mark_untyped(row, "string", "it has a very long key")
        valid_names = {key.lower() for key in members if key and "${" not in key}
        fields_ddl = ", ".join(
            f"{identifier(key)}: {to_sql_type(member)}"
            for key, member in members.items()
        )
        if members and len(valid_names) == len(members):
            return f"struct<{fields_ddl}>"
        return (
            "variant"
            if len(untyped_paths) == prior_untyped_count
            else mark_untyped(row, "string", "no struct can hold it")
        )

    return {
        key: VERBATIM if row.is_mixed else to_sql_type(row)
        for key, row in get_fields("").items()
    }
