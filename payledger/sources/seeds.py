"""Seed lists stored as files: JSON arrays of urls and CSV files with a url column.

Seed files are stored as rows (file_id, file_name, format, content), so
reading them is a per-row parse done with built-in JSON (variant) and regex
functions; a file that does not parse gives no rows and is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _json_array(content: Column) -> Column:
    """The elements of a JSON array as variants; NULL when not an array or not JSON."""
    # Element by element: one variant for a whole file has a size limit.
    return F.when(content.rlike(r"^\s*\["), F.from_json(content, "array<variant>"))


def scan_url_json(seeds: DataFrame) -> DataFrame:
    """One row per string element of each JSON seed file: file_id, pos, url.

    pos is the element's 0-based position among all elements; elements
    that are not strings are skipped, repeats stay, text is kept exactly.
    """
    arr = seeds.where(F.col("format") == "json").select("file_id", _json_array(F.col("content")).alias("a"))
    el = arr.select("file_id", F.posexplode("a").alias("pos", "v"))
    return (el.where(F.schema_of_variant("v") == "STRING")
            .select("file_id", F.col("pos").cast("int").alias("pos"),
                    F.variant_get("v", "$", "string").alias("url")))


def unparsable_json(seeds: DataFrame) -> DataFrame:
    """JSON seed files whose content is not a JSON array, with a reason."""
    content = F.col("content")
    other = ~content.rlike(r"^\s*\[") & F.try_parse_json(content).isNotNull()
    return (seeds.where(F.col("format") == "json").where(_json_array(content).isNull())
            .select("file_id", "file_name", F.when(other, "not_an_array").otherwise("invalid_json").alias("reason")))


# One CSV field: a double-quoted value (quotes doubled inside) or plain text
# up to the next comma; each field follows a comma. The possessive quantifiers
# match in a loop; others recurse for every repeat and so limit a field's length.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """Split one CSV line into fields, unquoting double-quoted ones."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(F.substring(f, 2, 1 << 30).substr(F.lit(1), F.length(f) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(f))


def scan_url_csv(seeds: DataFrame, column: str = "url") -> DataFrame:
    """The ``url`` field of every later non-empty line of each CSV seed file.

    The first line is the header. line_no is the 1-based number among all
    lines; a file without a ``url`` header gives no rows.
    """
    header = F.regexp_extract("content", r"^([^\r\n]*)", 1)
    files = (seeds.where(F.col("format") == "csv")
             .withColumn("at", F.array_position(csv_fields(header), column)).where(F.col("at") > 0))
    lines = files.select("file_id", "at", F.posexplode(F.split(F.col("content"), r"\r?\n")).alias("i", "line"))
    return lines.where((F.col("i") > 0) & (F.col("line") != "")).select("file_id", (F.col("i") + 1).cast("int").alias("line_no"),
                      F.try_element_at(csv_fields(F.col("line")), F.col("at").cast("int")).alias("url"))


def _seed_files(spark, root) -> DataFrame:
    from payledger.sources.tables import read_table
    return read_table(spark, root, "seed_files")


def scan_url_json_job(spark, root) -> DataFrame:
    return scan_url_json(_seed_files(spark, root))


def unparsable_json_job(spark, root) -> DataFrame:
    return unparsable_json(_seed_files(spark, root))


def scan_url_csv_job(spark, root) -> DataFrame:
    return scan_url_csv(_seed_files(spark, root))


# Reference SQL (DuckDB): string elements of JSON seed files that parse as arrays.
SCAN_URL_JSON_SQL = """
WITH docs AS (
  SELECT file_id, content::JSON AS doc FROM seed_files
  WHERE format = 'json' AND json_valid(content) AND json_type(content::JSON) = 'ARRAY'),
elements AS (
  SELECT file_id, doc, unnest(range(json_array_length(doc)::BIGINT)) AS pos FROM docs)
SELECT file_id, pos::INT AS pos, json_extract_string(doc, '$[' || pos || ']') AS url
FROM elements WHERE json_type(doc, '$[' || pos || ']') = 'VARCHAR'
"""
