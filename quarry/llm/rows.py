"""Row identity and shared-folder helpers of the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the session's shared workspace and read back.

    Later jobs read the files, so a lost executor costs no recomputation of what
    came before, and every reader sees the same rows.
    """
    folder = run_folder(df.sparkSession, f"llm/{name}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_row_key(df: DataFrame, column: str) -> DataFrame:
    """``df`` with a string column that names each row's place in its Parquet files.

    The key is unique even where ids are null or repeated, and is the same in
    every job. A DataFrame that isn't a plain file scan is stored first.
    """
    key = F.concat_ws(":", "_metadata.file_path", "_metadata.row_index").alias(column)
    try:
        return df.select("*", key)
    except AnalysisException:
        return stored(df, "rows").select("*", key)
