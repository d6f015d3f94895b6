"""Text report and CSV exports. Writes fail if the output folder already exists."""

from pyspark.sql import DataFrame


def write_text_report(lines_df: DataFrame, folder: str) -> None:
    """Write ``(line_no, line)`` rows in order as a single UTF-8 file inside ``folder``."""
    lines_df.repartition(1).sortWithinPartitions("line_no").select("line").write.text(
        folder
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files with headers and spreadsheet-compatible quoting."""
    df.write.csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
