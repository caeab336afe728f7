"""Target typing: table layouts from the catalog and checks of literal values against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shredkit.functions.convert import parse_int, parse_timestamp_utc
from shredkit.operators.literal import SharedParse
from shredkit.operators.messages import usable
from shredkit.sources.catalog import ColumnSpec, max_length, spark_type

_SIZED = r"^\s*(?i:n?varchar|n?char)\s*\(\s*(\d+)\s*\)\s*$"


def target_columns(catalog: DataFrame) -> DataFrame:
    """One row per catalog column with its Spark type and character limit.

    Concatenating-dialect (``dom``) tables are all text of at most 4096 characters.
    """
    t = F.lower(F.trim("sql_type"))
    base = F.regexp_extract(t, r"^([a-z0-9_]+)", 1)
    typed = (F.when(t.rlike(r"^n?(var)?char\s*\(") | t.startswith("time"), "string")
             .when(base == "bigint", "bigint").when(base == "int", "int").when(base == "smallint", "smallint")
             .when(base == "float", "double").when(base == "date", "date")
             .when(base.isin("datetime2", "datetime"), "timestamp_ntz").otherwise("string"))
    limit = F.when(F.col("sql_type").rlike(_SIZED), F.regexp_extract("sql_type", _SIZED, 1).cast("int"))
    dom = F.col("dialect") == "dom"
    return catalog.select(
        "target_table", F.col("ordinal").cast("int"), "column_name",
        F.when(dom, "string").otherwise(typed).alias("spark_type"),
        F.when(dom, F.lit(4096)).otherwise(limit).cast("int").alias("max_length"),
    ).dropDuplicates(["target_table", "ordinal"])


def table_schema(specs: list[ColumnSpec]) -> T.StructType:
    """Spark schema of a target table; character limits travel as column metadata."""
    fields = []
    for s in specs:
        dom = s.dialect == "dom"
        type_name = "string" if dom else spark_type(s.sql_type)
        limit = 4096 if dom else max_length(s.sql_type)
        meta = {"maxLength": limit} if limit is not None else {}
        fields.append(T.StructField(s.column_name, T._parse_datatype_string(type_name), True, meta))
    return T.StructType(fields)


# ------------------------------------------------------------ conversions

_INT_RANGES = {"bigint": "bigint", "int": "int", "smallint": "smallint"}
_TS7 = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,7})?(Z|[+-]\d{2}:\d{2})?$"
_DATE = r"^(\d{4}-\d{2}-\d{2})(Z|[+-]\d{2}:\d{2})?$"
_TIME = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?$"
_FLOAT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


#: White space as XML knows it.
XML_SPACE = " \t\r\n"


def declared_type(sql_type: Column) -> tuple[Column, Column]:
    """The name of a declared type, and its character limit ('' if it has none)."""
    t = F.lower(F.trim(sql_type))
    return F.regexp_extract(t, r"^([a-z0-9_]+)", 1), F.regexp_extract(t, r"^n?(?:var)?char\s*\(\s*(\d+)\s*\)$", 1)


def conversion_failure(raw: Column, sql_type: Column, ignored: str = " ") -> Column:
    """'type' or 'length' when a literal value cannot be stored in ``sql_type``; NULL when it can.

    ``sql_type`` is a column, so one expression serves every declared type.
    ``ignored`` are the characters that may surround values other than texts.
    """
    return _failure(raw, *declared_type(sql_type), ignored)


def _failure(raw: Column, base: Column, limit: Column, ignored: str) -> Column:
    v = F.btrim(raw, F.lit(ignored))
    int_ok = v.rlike(r"^[+-]?\d+$") & (
        F.when(base == "bigint", v.try_cast("bigint").isNotNull())
        .when(base == "int", v.try_cast("int").isNotNull())
        .otherwise(v.try_cast("smallint").isNotNull()))
    failure = (
        F.when(base.isin("bigint", "int", "smallint"), F.when(~int_ok, "type"))
        .when(base == "float", F.when(~(v.rlike(_FLOAT) & v.try_cast("double").isNotNull()), "type"))
        .when(base == "date", F.when(~(v.rlike(_DATE) & F.regexp_extract(v, _DATE, 1).try_cast("date").isNotNull()),
                                     "type"))
        .when(base.isin("datetime2", "datetime"), F.when(~(v.rlike(_TS7) & parse_timestamp_utc(v).isNotNull()), "type"))
        .when(base == "time", F.when(~v.rlike(_TIME), "type"))
        .when(limit != "", F.when(F.length(F.trim(raw)) > limit.cast("int"), "length"))
    )
    return F.when(v != "", failure)


def typed(raw: Column, sql_type: str) -> Column:
    """A literal value in the Spark type of its declared column; NULL for '' and for what :func:`conversion_failure` reports."""
    kind, limit, v = spark_type(sql_type), max_length(sql_type), F.btrim(raw, F.lit(XML_SPACE))
    if kind in ("bigint", "int", "smallint"):
        return parse_int(v, kind)
    if kind == "double":
        return F.when(v.rlike(_FLOAT), v.try_cast(kind))
    if kind == "date":
        return F.when(v.rlike(_DATE), F.regexp_extract(v, _DATE, 1).try_cast(kind))
    if kind == "timestamp_ntz":
        return F.when(v.rlike(_TS7), parse_timestamp_utc(v))
    if sql_type.strip().lower().startswith("time"):
        return F.when(v.rlike(_TIME), v)
    return F.when((raw != "") if limit is None else (raw != "") & (F.length(F.trim(raw)) <= limit), raw)


def typed_columns(specs: list[ColumnSpec]) -> list[Column]:
    """The columns of a literal row in their declared types; values that don't fit become NULL."""
    flags = {s.column_name for s in specs if s.to_flag}
    out = []
    for s in specs:
        value = F.col(s.column_name)
        if s.value_kind == "load_time":
            value = F.to_utc_timestamp(value, F.current_timezone())  # the UTC clock reading, whatever the session's zone
        elif s.value_kind in ("path", "constant", "copy") and not (s.to_flag or s.constant_value in flags):
            value = typed(value, s.sql_type)
        out.append(value.cast(spark_type(s.sql_type)).alias(s.column_name))
    return out


def failed_conversions(records: DataFrame, tables: dict[str, list[ColumnSpec]]) -> DataFrame:
    """Every literal path value of a usable record that does not fit its declared column."""
    shared = SharedParse([s.xml_path for specs in tables.values() for s in specs
                          if s.dialect == "xpath" and s.value_kind == "path"])
    return FailedValues(tables, shared).rows(usable(shared.attach(records)))


class FailedValues:
    """Finds values of records with a shared parse that don't fit their declared columns.

    Every distinct value is read once per record into one array; the array is
    exploded and matched to the declared columns through a small table derived
    from the catalog (one row per checked column), and the conversion rule is
    a single expression over the declared type.
    """

    def __init__(self, tables: dict[str, list[ColumnSpec]], shared: SharedParse, kinds: tuple[str, ...] = ("path",),
                 ignored: str = " "):
        sources: dict[tuple[str, str], int] = {}
        self.checked = []
        for name, specs in sorted(tables.items()):
            for s in specs:
                if s.dialect == "xpath" and s.value_kind in kinds and not s.to_flag:
                    source = (s.value_kind, (s.xml_path if s.value_kind == "path" else s.constant_value) or "")
                    self.checked.append((sources.setdefault(source, len(sources)), name, s.column_name, s.sql_type))
        self.values = F.array(*[shared.path(v) if kind == "path" else F.lit(v) for kind, v in sources])
        self.reason = _failure(F.col("raw_value"), F.col("base"), F.col("limit"), ignored)

    def rows(self, parsed: DataFrame) -> DataFrame:
        """One row per failed value: record position, table, column, value and reason."""
        columns = parsed.sparkSession.createDataFrame(
            self.checked, "path_pos int, target_table string, column_name string, sql_type string")
        base, limit = declared_type(F.col("sql_type"))  # once per column, not per value
        columns = columns.select("path_pos", "target_table", "column_name", base.alias("base"), limit.alias("limit"))
        raw = (parsed.select("topic", "partition", "offset", F.posexplode(self.values).alias("path_pos", "raw_value"))
               .where(F.trim("raw_value") != ""))
        return (raw.join(F.broadcast(columns), "path_pos").withColumn("reason", self.reason)
                .where(F.col("reason").isNotNull())
                .select("topic", "partition", "offset", "target_table", "column_name", "raw_value", "reason"))


# Reference SQL (DuckDB dialect): declared columns with their Spark types.
TARGET_COLUMNS_SQL = r"""
SELECT target_table, CAST(ordinal AS INTEGER) AS ordinal, column_name,
  CASE WHEN dialect = 'dom' THEN 'string'
       WHEN regexp_matches(lower(trim(sql_type)), '^n?(var)?char\s*\(') OR lower(trim(sql_type)) LIKE 'time%'
         THEN 'string'
       WHEN lower(trim(sql_type)) = 'bigint' THEN 'bigint'
       WHEN lower(trim(sql_type)) = 'int' THEN 'int'
       WHEN lower(trim(sql_type)) = 'smallint' THEN 'smallint'
       WHEN lower(trim(sql_type)) = 'float' THEN 'double'
       WHEN lower(trim(sql_type)) = 'date' THEN 'date'
       WHEN regexp_matches(lower(trim(sql_type)), '^datetime') THEN 'timestamp_ntz'
       ELSE 'string' END AS spark_type,
  CASE WHEN dialect = 'dom' THEN 4096
       WHEN regexp_matches(sql_type, '^\s*(?i:n?varchar|n?char)\s*\(\s*\d+\s*\)\s*$')
         THEN CAST(regexp_extract(sql_type, '\((\d+)\)', 1) AS INTEGER)
       END AS max_length
FROM column_paths
"""
