"""Schema definitions for the input tables and the store.

Timestamps are timezone-naive. Post and comment ids are strings; account ids are integers.

Several column names come from the site and are misleading:

* ``profiles.follower_num`` counts the accounts an author follows; ``fans_num`` their followers.
* In the comment tables ``followers_count`` counts the accounts a commenter follows and
  ``fans_count`` their followers. In ``edges`` the meaning is reversed: ``followers_count``
  counts followers and ``friends_count`` the accounts followed.
* In an edge with friendship ``fans``, ``id`` follows ``uid``; with ``followers``, ``uid``
  follows ``id``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

Columns = Mapping[str, str]


def parse_schema(text: str) -> dict[str, str]:
    """Parse ``"name type, name type"`` into an ordered mapping from name to Spark SQL type."""
    return dict(column.split() for column in text.split(","))


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """Definition of a store table: its columns, natural key and non-nullable columns.

    ``partition_by`` maps each partition column to the SQL expression that computes it.
    ``family`` is the logical table name in a data directory. Tables in a family share their keys.
    """

    name: str
    family: str
    columns: Columns
    key: tuple[str, ...]
    required: tuple[str, ...]
    partition_by: Mapping[str, str] = field(default_factory=dict)


CAPTURE_ORDER_COLUMNS = ("fetched_at", "capture_id")
CAPTURE_BODY_COLUMNS = ("body", "main_page", "info_page")
BOARD_KEY = ("board_date", "period_type", "field_id")
EDGE_LIST_KEY = ("friendship", "uid")
FEED_KEY = ("uid", "start_date", "end_date")

RANK_FIELDS = parse_schema(
    """board_date string, period_type string, field_id bigint, field_name string, uid bigint,
    screen_name string, score double, curr_rank bigint, last_rank bigint, rank_up_down string"""
)

PERSON_FIELDS = parse_schema(
    """uid bigint, authentication_grade string, screen_name string, location string, sex string,
    sexual_orientation string, marriage string, birthday string, blood_type string, blog string,
    style_domain string, intro string, regist_time date, ip_region string, authentication string,
    company string, university string, tags string, growth_value bigint, vip_rank bigint,
    follower_num bigint, fans_num bigint, post_num bigint"""
)
PROFILE_FIELDS = PERSON_FIELDS | parse_schema("industry_category string")

# Account attributes that the site returns in a fan or follow list.
ACCOUNT_FIELDS = parse_schema(
    """id bigint, idstr string, class bigint, name string, province bigint, city bigint,
    location string, description string, url string, profile_image_url string,
    cover_image_phone string, profile_url string, domain string, gender string,
    followers_count bigint, followers_count_str string, friends_count bigint,
    pagefriends_count bigint, statuses_count bigint, video_status_count bigint,
    video_play_count bigint, favourites_count bigint, created_at string,
    allow_all_act_msg boolean, geo_enabled boolean, verified boolean, verified_type bigint,
    status_id bigint, status_idstr string, ptype bigint, allow_all_comment boolean,
    verified_reason string, verified_trade string, verified_reason_url string,
    verified_source string, verified_source_url string, bi_followers_count bigint, lang string,
    star bigint, mbtype bigint, mbrank bigint, svip bigint, block_word bigint, block_app bigint,
    chaohua_ability bigint, brand_ability bigint, nft_ability bigint, credit_score bigint,
    user_ability bigint, urank bigint, story_read_state bigint, vclub_member bigint,
    is_teenager bigint, is_guardian bigint, is_teenager_list bigint, pc_new bigint,
    special_follow boolean, planet_video bigint, video_mark bigint, live_status bigint,
    user_ability_extend bigint, brand_account bigint, hongbaofei bigint, sexual_content boolean,
    status_total_cnt bigint, status_repost_cnt bigint, status_comment_cnt bigint,
    status_like_cnt bigint, status_comment_like_cnt bigint"""
)
EDGE_FIELDS = parse_schema("friendship string, uid bigint") | ACCOUNT_FIELDS

POST_COUNTERS = ("forward_count", "comment_count", "like_count")
POST_FIELDS = parse_schema(
    """mid string, uid bigint, screen_name string, created_at timestamp_ntz, app_source string,
    pictures string, content string, content_topics string, urls string, forward_count bigint,
    comment_count bigint, like_count bigint"""
)

COMMENT_FIELDS = parse_schema(
    """comment_id string, created_at timestamp_ntz, floor_number bigint, content string,
    source string, comment_badge string, reply_count bigint, like_count bigint, uid bigint,
    screen_name string, home_url string, gender string, post_count bigint, verified boolean,
    verified_type bigint, verified_type_ext bigint, verified_reason string, description string,
    mbtype bigint, urank bigint, mbrank bigint, followers_count bigint, fans_count bigint"""
)
COMMENT_REQUIRED = ("comment_id", "created_at", "floor_number", "uid", "screen_name")

COMPLETION_FIELDS = parse_schema(
    "uid bigint, info_type string, start_date date, end_date date"
)

_CRAWLED_AT_FIELD = parse_schema("crawled_at timestamp_ntz")

# Rows from captures have ``crawled_at``; rows from legacy files have the other two columns.
LINEAGE_FIELDS = _CRAWLED_AT_FIELD | parse_schema("crawl_date date, source_file string")

# Columns that distinguish crawls of the same key. A crawl date sorts as midnight on that date.
CRAWL_TIME_COLUMNS = ("crawled_at", "crawl_date")
CRAWL_TIME_EXPR = "coalesce(crawled_at, CAST(crawl_date AS timestamp_ntz))"


def _build_capture_schema(
    request_ddl: str, body_ddl: str = "body string"
) -> dict[str, str]:
    return parse_schema(
        f"capture_id bigint, {request_ddl}, fetched_at timestamp_ntz, {body_ddl}"
    )


INPUT_TABLES = {
    "board_pages": _build_capture_schema(
        "board_date string, period_type string, field_id bigint, page int"
    ),
    "profile_pages": _build_capture_schema(
        "uid bigint", "main_page string, info_page string"
    ),
    "edge_pages": _build_capture_schema(
        "uid bigint, friendship string, layout string, page int"
    ),
    "feed_pages": _build_capture_schema(
        "uid bigint, start_date date, end_date date, page int, chunk int"
    ),
    "long_texts": _build_capture_schema("mid string"),
    "comment_pages": _build_capture_schema(
        "depth int, parent_id string, page_cursor bigint"
    ),
    "export_records": parse_schema("path string, record_no bigint, record string"),
    "completion_log": COMPLETION_FIELDS,
    "stored_ranks": RANK_FIELDS | _CRAWLED_AT_FIELD,
    "stored_edges": EDGE_FIELDS | _CRAWLED_AT_FIELD,
    "stored_posts": POST_FIELDS | _CRAWLED_AT_FIELD,
    "stored_comments": (
        parse_schema("comment_id string, depth int, parent_id string")
        | COMMENT_FIELDS
        | _CRAWLED_AT_FIELD
    ),
}

# The columns that identify a request in each capture table.
REQUEST_KEYS = {
    "board_pages": (*BOARD_KEY, "page"),
    "profile_pages": ("uid",),
    "edge_pages": (*EDGE_LIST_KEY, "layout", "page"),
    "feed_pages": (*FEED_KEY, "page", "chunk"),
    "long_texts": ("mid",),
    "comment_pages": ("depth", "parent_id", "page_cursor"),
}

_DAY_PARTITIONING = {"day": "to_date(created_at)"}

LEADERBOARD = TableSpec(
    "leaderboard",
    "stored_ranks",
    RANK_FIELDS | LINEAGE_FIELDS,
    key=(*BOARD_KEY, "uid"),
    required=(*BOARD_KEY, "field_name", "uid", "screen_name", "score", "curr_rank"),
    partition_by={"period": "concat(period_type, '-', board_date)"},
)
PROFILES = TableSpec(
    "profiles",
    "profiles",
    PROFILE_FIELDS | LINEAGE_FIELDS,
    key=("uid",),
    required=("uid", "screen_name"),
)
EDGES = TableSpec(
    "edges",
    "stored_edges",
    EDGE_FIELDS | LINEAGE_FIELDS,
    key=(*EDGE_LIST_KEY, "id"),
    required=(*EDGE_LIST_KEY, "id", "idstr", "name"),
)
POSTS = TableSpec(
    "posts",
    "stored_posts",
    POST_FIELDS | LINEAGE_FIELDS,
    key=("mid",),
    required=("mid", "uid", "screen_name", "created_at"),
    partition_by=_DAY_PARTITIONING,
)
COMMENTS_L1 = TableSpec(
    "comments_l1",
    "stored_comments",
    parse_schema("mid string") | COMMENT_FIELDS | LINEAGE_FIELDS,
    key=("comment_id",),
    required=("mid", *COMMENT_REQUIRED),
    partition_by=_DAY_PARTITIONING,
)
COMMENTS_L2 = TableSpec(
    "comments_l2",
    "stored_comments",
    parse_schema("first_comment_id string") | COMMENT_FIELDS | LINEAGE_FIELDS,
    key=("comment_id",),
    required=("first_comment_id", *COMMENT_REQUIRED),
    partition_by=_DAY_PARTITIONING,
)
COMPLETION_LOG = TableSpec(
    "completion_log",
    "completion_log",
    COMPLETION_FIELDS,
    key=tuple(COMPLETION_FIELDS),
    required=tuple(COMPLETION_FIELDS),
    partition_by={"info_type": "info_type"},
)

# ``source_id`` is a capture id, or a file's path and fingerprint; ``position`` is the record
# number within that source, or 0 when the whole capture is quarantined.
QUARANTINE = TableSpec(
    "quarantine",
    "quarantine",
    parse_schema(
        """source_table string, source_id string, position bigint, fetched_at timestamp_ntz,
        reason string, body string"""
    ),
    key=("source_table", "source_id", "position"),
    required=("source_table", "source_id", "position", "reason"),
    partition_by={"source_table": "source_table"},
)

DATA_TABLES = (LEADERBOARD, PROFILES, EDGES, POSTS, COMMENTS_L1, COMMENTS_L2)
STORE_TABLES = (*DATA_TABLES, COMPLETION_LOG, QUARANTINE)

# The schema that each family exposes to jobs, regardless of the underlying table.
FAMILY_COLUMNS = INPUT_TABLES | {
    PROFILES.family: PROFILE_FIELDS | _CRAWLED_AT_FIELD,
    QUARANTINE.family: QUARANTINE.columns,
}

# Maps each depth to its comment table and parent id column.
COMMENT_LEVELS = {1: (COMMENTS_L1, "mid"), 2: (COMMENTS_L2, "first_comment_id")}

# Maximum lengths, in code points, of the post body columns in the collector's relational database.
BODY_WIDTHS = {"content": 3000, "content_topics": 1500, "urls": 2000}
