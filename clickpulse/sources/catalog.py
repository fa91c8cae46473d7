"""Lookup lists: the product catalog and the referrer names.

Both come as raw lines (``line_no``, ``line``), one row per line of the source file. A line keeps
every character except one trailing carriage return, since the product key events carry is the
whole catalog line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions import csv_field_split, strip_one_cr


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A table of raw lines with 1-based line numbers."""
    return spark.read.schema("line_no BIGINT, line STRING").parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A raw text file as (line_no, line), keeping carriage returns.

    Lines split on newline only. Numbering uses ``zipWithIndex`` on the file's line order,
    which distributes the work and keeps line order across partitions.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    indexed = raw.rdd.zipWithIndex().map(lambda r: (r[1] + 1, r[0][0]))
    return spark.createDataFrame(indexed, "line_no BIGINT, line STRING")


def load_product_catalog(lines: DataFrame) -> DataFrame:
    """Catalog lines as product keys with brand and name parsed; duplicate lines stay."""
    product = strip_one_cr("line")
    brand, name = csv_field_split(product)
    return lines.select("line_no", product.alias("product"),
                        brand.alias("brand"), name.alias("name"))


def load_referrers(lines: DataFrame) -> DataFrame:
    """Referrer names, one row per line."""
    return lines.select("line_no", strip_one_cr("line").alias("referrer"))


def distinct_products(catalog: DataFrame) -> DataFrame:
    """Distinct product keys with the first line holding each and how many lines do."""
    return (catalog.groupBy("product")
            .agg(F.min("line_no").alias("first_line_no"), F.count("*").alias("line_count")))


# Expected-result SQL (DuckDB) for the lookup lists.
LOAD_PRODUCT_CATALOG_SQL = """
WITH l AS (SELECT line_no, regexp_replace(line, '\\r$', '') AS product FROM product_lines),
f AS (SELECT line_no, product, regexp_extract(product, '^("(?:[^"]|"")*"|[^,]*)', 1) AS b FROM l),
r AS (SELECT *, CASE WHEN substr(product, length(b) + 1, 1) = ',' THEN substr(product, length(b) + 2) END AS n FROM f)
SELECT line_no, product,
       CASE WHEN product IS NULL THEN NULL
            WHEN b LIKE '"%"' THEN replace(b[2:-2], '""', '"') ELSE b END AS brand,
       CASE WHEN n LIKE '"%"' THEN replace(n[2:-2], '""', '"') ELSE n END AS name
FROM r
"""

LOAD_REFERRERS_SQL = """
SELECT line_no, regexp_replace(line, '\\r$', '') AS referrer FROM referrer_lines
"""

CATALOG_DISTINCT_PRODUCTS_SQL = """
SELECT regexp_replace(line, '\\r$', '') AS product, min(line_no) AS first_line_no, count(*) AS line_count
FROM product_lines GROUP BY 1
"""
