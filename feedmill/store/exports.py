"""Export delimited files for use outside Spark."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.extract.edges import FANS, FOLLOWS, extract_legacy_accounts
from feedmill.sources.delimited import COMMA, TAB, append_delimited, read_delimited
from feedmill.sources.scratch import checkpoint_rows
from feedmill.store.current import get_current_comments

EXPORTED_COMMENT_FIELDS = (
    "depth",
    "parent_id",
    "created_at",
    "uid",
    "screen_name",
    "content",
    "like_count",
)

# Directory name and column prefix for each friendship type in legacy site exports.
LIST_FILE_NAMES = {FANS: "fans", FOLLOWS: "follows"}


def export_comments(comments: DataFrame, output_dir: str) -> DataFrame:
    """Append the current comments, then the replies, to a TSV export and read it back.

    Text round-trips unchanged. Timestamps lose fractional seconds, and null content is read back
    as an empty string.
    """
    current_df = checkpoint_rows(
        get_current_comments(comments, *EXPORTED_COMMENT_FIELDS)
    )
    append_delimited(current_df.filter("depth = 1"), output_dir, TAB)
    append_delimited(current_df.filter("depth != 1"), output_dir, TAB)
    return read_delimited(
        comments.sparkSession, output_dir, TAB, dict(current_df.dtypes)
    )


def export_old_site_lists(pages: DataFrame, output_dir: str) -> DataFrame:
    """Append legacy site lists to the ``fans`` and ``follows`` CSV exports and read both back."""
    accounts = checkpoint_rows(extract_legacy_accounts(pages))
    exports = []
    for friendship, name in LIST_FILE_NAMES.items():
        df = accounts.filter(F.col("friendship") == friendship).selectExpr(
            "uid", f"id AS {name}_id", f"nick AS {name}_nick"
        )
        append_delimited(df, f"{output_dir}/{name}", COMMA)
        exported_df = read_delimited(
            pages.sparkSession, f"{output_dir}/{name}", COMMA, dict(df.dtypes)
        )
        exports.append(
            exported_df.select(F.lit(friendship), "*").toDF(*accounts.columns)
        )
    return reduce(DataFrame.union, exports)
