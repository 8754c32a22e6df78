"""Identify stored rows by file path and row index, so that they can be selected without shuffling the texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, getbit, lit, replace, shiftright, struct

from gazelake.scratch import materialize, new_scratch_folder


def ensure_parquet_source(docs: DataFrame) -> str:
    """Return the Parquet path of ``docs`` if it is a full scan of one file or directory, or else of a scratch copy."""
    spark = docs.sparkSession
    files = docs.inputFiles()
    plan = docs._jdf.queryExecution().analyzed()
    if (
        files
        and plan.nodeName() == "LogicalRelation"
        and plan.relation().toString() == "parquet"
    ):
        root_paths = plan.relation().location().rootPaths()
        source_path = root_paths.head().toString()
        if root_paths.size() == 1 and set(
            spark.read.schema(docs.schema).parquet(source_path).inputFiles()
        ) == set(files):
            return source_path
    scratch_path = new_scratch_folder(spark)
    docs.write.parquet(scratch_path)
    return scratch_path


def locator(source_df: DataFrame) -> Column:
    """Return a struct of each row's ``file`` path and ``row`` index, for a DataFrame read directly from Parquet."""
    metadata = source_df.metadataColumn("_metadata")
    # Normalize the URI, since file listings can report the same file as file:/a or file:///a.
    file_path = replace(metadata["file_path"], lit(":///"), lit(":/"))
    return struct(file_path.alias("file"), metadata["row_index"].alias("row")).alias(
        "locator"
    )


def select_by_locators(source_df: DataFrame, locators: DataFrame) -> DataFrame:
    """Return the rows of ``source_df`` referenced by the ``locator`` column of ``locators``.

    The locators are packed into bitmaps with one bit per row. This lets Spark use a broadcast join for much larger
    tables, which avoids shuffling the texts. If the stored bitmaps are too large to broadcast, a regular join is used.
    """
    grouped_by_word = locators.groupBy(
        "locator.file", shiftright("locator.row", 6).alias("word")
    )
    masks = materialize(
        grouped_by_word.agg(
            bit_or(expr("shiftleft(1L, int(locator.row % 64))")).alias("mask")
        )
    )
    row_locator = locator(source_df)
    is_bit_set = getbit(masks["mask"], (row_locator["row"] % 64).cast("int")) == 1
    is_same_word = (row_locator["file"] == masks["file"]) & (
        shiftright(row_locator["row"], 6) == masks["word"]
    )
    return source_df.join(masks, is_same_word & is_bit_set, "left_semi")
