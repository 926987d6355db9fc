"""Generate a small random dataset with a high proportion of edge cases.

It includes duplicate keys, tied timestamps, missing fields, and skew towards one author, post and
comment. All data is synthetic, and the malformed bodies and records are intentional.
"""

import json
import random
from datetime import timedelta

from tests import samples as make

AUTHORS = [1] * 6 + list(range(2, 13))
ACCOUNTS = [20] * 8 + list(range(1, 30))
POSTS = ["1"] * 12 + [str(number) for number in range(2, 45)] + ["007"]
COMMENTS = [str(number) for number in range(30, 330)]
NAMES = ["ann", "Ann", "b o", "阿云", "云🎈", "o'x&y", ""]
COUNTS = [
    0,
    7,
    12,
    -1,
    None,
    "12",
    "1.13万",
    "3千",
    "2亿",
    "20.1",
    "10万+",
    "1千万",
    "",
    " 5",
    "nan",
]
NUMBERS = [None, -1, 0, 0, 1, 3, 9, 10, 11, 250, 70000]
TOPICS = [
    None,
    "",
    "#a#",
    "#a#,#b#",
    "#b#,#a#,#a#",
    "#a,b#,#A#,#b#,#@Ann#",
    "##,#云#,#a#,#🎈#",
    "#a#,#b",
]
TEXTS = [
    None,
    "",
    " ",
    "Buy it NOW please",
    "buy  it now\tplease\r\n",
    "@ann @ann hi @Ann@阿云 @b",
    '"',
    'say "hi", \\ or\tnot',
    "two\nlines ",
    "lone\rreturn",
    "#start",
    "É🎈" * 5,
    "é🎈" * 5,
    '\\"',
    "null",
]
MARKUP = [
    None,
    "",
    " ",
    'a <img alt="[x]">b<br\n/>',
    "p☞q>r ☞s",
    "#a b# ## #c\rd# #e\nf#",
    r"x\r\ny\r \nz",
    '<a href="https://a.example/?q=1&amp;r">#t#</a> <a\nclass="k" href="">&lt;</a>',
    "🎈" * 3001,
]
SHOWN_TIMES = [
    "2022-04-29 00:00",
    "2022-04-30 12:00",
    "2022-05-01 23:59",
    "2022-04-30 08:15",
    "2022-05-02 00:00",
    "2022-04-31 10:00",
    "2022-4-30 1:00",
    "2022-04-30 12:00:05",
    "",
    "today",
]
SOURCE_TIMES = ["Sat Apr 30 13:00:00 +0800 2022"] * 6 + [
    "Mon Mar 13 02:30:00 -0500 2022",
    "Sat Apr 31 13:00:00 +0800 2022",
    "just now",
    None,
]
FAILED_RESPONSES = [
    None,
    "",
    make.ERROR_PAGE,
    '{"ok":0}',
    '{"ok":1}',
    '{"data":null}',
    "[]",
    "7",
]


class _RandomDataGenerator(random.Random):
    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def thinned(self, record: dict) -> dict:
        """Randomly drop a few keys and set a few values to null."""
        retained_fields = {
            key: value for key, value in record.items() if self.random() > 0.04
        }
        return {
            key: value if self.random() > 0.04 else None
            for key, value in retained_fields.items()
        }

    def fetched(self, row: dict, body_column: str = "body") -> dict:
        """Randomly offset the fetch time and sometimes inject a failed or malformed body."""
        row["fetched_at"] += timedelta(
            minutes=self.choice([0, 0, 1.5, 59.99, 60, 600, -9000])
        )
        if self.random() < 0.2:
            body = row[body_column] or ""
            row[body_column] = self.choice(
                [*FAILED_RESPONSES, body[: len(body) * 3 // 4], body + " x"]
            )
        return row

    def moment(self):
        days = self.choice([-48, -9, -2, -1, 0, 0, 0, 1, 2])
        seconds = self.choice(
            [-43200, -34200, 0, 0, 0.25, 1800, 3599.5, 3600, 5400.5, 43199]
        )
        return make.POSTED_AT + timedelta(days=days, seconds=seconds)

    def stored(self, rows: list[dict], key_columns: tuple[str, ...]) -> list[dict]:
        """Vary crawl times and add duplicates; rows with the same key and time are identical."""
        versions = {}
        for row in rows:
            row["crawled_at"] += timedelta(days=self.choice([-10, 0, 6, 7]))
            versions[tuple(row[name] for name in (*key_columns, "crawled_at"))] = row
        distinct_rows = list(versions.values())
        return distinct_rows + self.choices(distinct_rows, k=len(distinct_rows) // 5)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    chance = _RandomDataGenerator(seed)
    builders = {
        "board_pages": (_generate_board_page, 60),
        "profile_pages": (_generate_profile_page, 60),
        "edge_pages": (_generate_edge_page, 70),
        "feed_pages": (_generate_feed_page, 90),
        "long_texts": (_generate_long_text, 90),
        "comment_pages": (_generate_comment_page, 260),
        "completion_log": (_generate_completion_record, 40),
    }
    tables = {
        name: [build_row(chance) for _ in range(row_count)]
        for name, (build_row, row_count) in builders.items()
    }
    full_board = make.later_board_page(
        [make.entry(500 + position) for position in range(98)]
    )
    tables["board_pages"].append(make.board_page(2, full_board, minute=1))
    tables["comment_pages"] += [
        make.comment_page(1, "long", [make.comment("x")], cursor or -1, cursor + 1)
        for cursor in range(11)
    ]
    return {
        **tables,
        **_generate_stored_tables(chance),
        "export_records": _generate_export_records(chance),
    }


def _generate_board_page(chance: _RandomDataGenerator) -> dict:
    choice = chance.choice
    entries = chance.some(
        lambda: chance.thinned(
            make.entry(
                choice([*ACCOUNTS, "x1"]), choice([1, 2, 50]), screen_name=choice(NAMES)
            )
        ),
        6,
    )
    fields = chance.some(lambda: (choice([1, 2, 3, 4, "x"]), choice(NAMES)), 4)
    page = choice([1, 1, 2, 3])
    body = (
        make.first_board_page(entries, fields)
        if page == 1
        else make.later_board_page(entries)
    )
    board_date = choice(["20220418", "20220418", "20220411"])
    return chance.fetched(
        make.board_page(page, body, choice([1, 2, 3, 9]), board_date=board_date)
    )


def _generate_profile_page(chance: _RandomDataGenerator) -> dict:
    choice = chance.choice
    counts_html = make.count_cells_html(
        choice(COUNTS), choice([5, 5, "1.13万", None]), choice(COUNTS)
    )
    fragments = [
        make.profile_detail_html("昵称", choice([" ann", r"a\r\nnn", "", "阿云"])),
        make.profile_detail_html("所在地", choice(["north  town", r"north\r\n"])),
        make.profile_detail_html(
            "注册时间",
            choice([r"\r\n 2020-01-28 ", "2021-02-29", "2020-1-2", "hidden"]),
        ),
        make.profile_detail_html(
            "公司",
            choice([r' <a href="/w">a b</a> (2017 - )<br/>\r\n role', "no link"]),
        ),
        make.profile_detail_html("简介", r"a/b\tc"),
        '博客：</span><a href="https://a.example/"> https://a.example/me</a>',
        '<span class="pt_detail ipRegion">north <span></span></span>',
        r'<a node-type="tag"><span></span>\r\n t 1</a><a node-type="tag"><span></span></a>',
        f'<h1 class="username">{choice(NAMES)}</h1><p class="p_txt">a / b</p>',
        r"行业类别</span>\r\n\t tea - shops </span>",
        f'<div class="pf_intro" title="well known"><em class="W_icon icon_member{choice(["", 6])}">',
        f'成长值：<span class="num">{choice(["", 450])}</span>',
        counts_html,
    ]
    info_html = "".join(fragment for fragment in fragments if chance.random() < 0.8)
    badge = choice(
        [None, "approve", "approve_gold", "approve_co", "approve_co", "club"]
    )
    main_page_fields = {
        "badge": badge,
        "page_id": choice(["01", "22", "3", ""]),
        "counts": make.count_cells_html(),
    }
    row = make.profile_page(choice(AUTHORS), info_html, **main_page_fields)
    return chance.fetched(row, choice(["main_page", "info_page"]))


def _generate_edge_page(chance: _RandomDataGenerator) -> dict:
    choice = chance.choice

    def generate_user() -> dict:
        overrides = {
            "name": choice(NAMES),
            "followers_count": choice(NUMBERS),
            "province": choice([11, "11", "far"]),
            "verified": choice([True, False]),
            "insecurity": choice([{}, {"sexual_content": False}]),
            "status_total_counter": {"like_cnt": choice(NUMBERS)},
        }
        return chance.thinned(make.user(choice(ACCOUNTS), **overrides))

    users = chance.some(generate_user, 12)
    total = choice([None, 0, 6, 20, 21, 41, 5000])
    friendship = choice(["fans", "fans", "followers", "other"])
    row = make.edge_page(
        choice(AUTHORS), users, choice([1, 2, 4]), total, friendship=friendship
    )
    if chance.random() < 0.25:
        entries = [
            f'<li action-type="itemClick" action-data="uid={choice(ACCOUNTS)}&fnick={nickname}&f=1">'
            for nickname in chance.choices([*NAMES, " a,b ", 'q"q', "#x"], k=6)
        ]
        row.update(layout="html", body=make.wrap_in_script("".join(entries)))
    return chance.fetched(row)


def _generate_feed_page(chance: _RandomDataGenerator) -> dict:
    choice = chance.choice

    def generate_item() -> str:
        nickname = choice([None, *NAMES, *[json.dumps(name)[1:-1] for name in NAMES]])
        mid = choice([None, *POSTS, *COMMENTS[15:45]])
        is_pinned = chance.random() < 0.15
        counts = chance.choices(COUNTS, k=3)
        return make.item(
            mid, choice(SHOWN_TIMES), nickname, is_pinned, choice([0, 1, 3]), counts
        )

    end_date = make.END + timedelta(days=choice([0, 0, 0, 1]))
    items = chance.some(generate_item, 5)
    row = make.feed_page(
        choice(AUTHORS), items, choice([1, 3]), choice([0, 1, 2]), end_date=end_date
    )
    return chance.fetched(row)


def _generate_long_text(chance: _RandomDataGenerator) -> dict:
    mid = chance.choice([*POSTS, *COMMENTS[15:45]])
    return chance.fetched(make.long_text(mid, chance.choice([*MARKUP, 5])))


def _generate_comment_page(chance: _RandomDataGenerator) -> dict:
    choice = chance.choice

    def generate_comment() -> dict:
        commenter = {
            "id": choice(ACCOUNTS),
            "screen_name": choice(NAMES),
            "verified": choice([True, False]),
            "follow_count": choice(COUNTS),
            "followers_count": choice(COUNTS),
        }
        overrides = {
            "created_at": choice(SOURCE_TIMES),
            "text": choice(MARKUP[:-1]),
            "comment_badge": choice([[], [{"name": "fan"}, {"name": "other"}], [{}]]),
            "total_number": choice(COUNTS),
            "like_count": choice(COUNTS),
            "user": chance.thinned(commenter),
        }
        stored_id = choice(COMMENTS)
        repeated_id = f"n{choice(range(9))}"
        rare_id = f"m{choice(range(400))}"
        return chance.thinned(
            make.comment(
                choice([stored_id, repeated_id, rare_id, rare_id]), **overrides
            )
        )

    depth = choice([1, 1, 1, 2, 2, 2, 3])
    parent_id = choice(
        POSTS + COMMENTS[15:25] if depth == 1 else COMMENTS[:25] + ["n1", "n2", "n3"]
    )
    cursor = choice([-1, -1, -1, 5, 6, 7, 0])
    max_id = choice([0, 5, 6, 7, -1, None])
    row = make.comment_page(
        depth, parent_id, chance.some(generate_comment, 4), cursor, max_id
    )
    if chance.random() < 0.06:
        row["body"] = make.NO_REPLIES_RESPONSE
    return chance.fetched(row)


def _generate_completion_record(chance: _RandomDataGenerator) -> dict:
    stage = chance.choice(
        ["post", "first_comment", "second_comment", "second", "other"]
    )
    start = make.START + timedelta(days=chance.choice([0, 0, 0, -9, -3, 3, 5]))
    end = start + timedelta(days=chance.choice([2, 2, 2, 0, 11, -1]))
    return make.completion_record(chance.choice([2, 2, 2, 3, 4]), stage, start, end)


def _generate_stored_tables(chance: _RandomDataGenerator) -> dict[str, list[dict]]:
    choice = chance.choice

    def generate_counts(*columns: str) -> dict:
        return {column: choice(NUMBERS) for column in columns}

    def generate_rank() -> dict:
        week = choice(
            ["20220418"] * 4
            + ["20220411", "20220404", "20220414", "20220423", "20220431"]
        )
        period_type, board_date = choice(
            [("week", week)] * 6 + [("month", "202203"), ("week", "202203")]
        )
        return make.stored_rank(
            choice(AUTHORS[:-1]),
            choice([0, 1, 1, 2, 100, 101]),
            field_id=choice([1, 2, 3]),
            field_name=choice(["a", "b", "all"]),
            score=choice([1.5, 80.0]),
            period_type=period_type,
            board_date=board_date,
        )

    def generate_edge() -> dict:
        row = make.stored_edge(
            choice(AUTHORS),
            choice(ACCOUNTS[:20]),
            choice(["fans"] * 5 + ["followers", "followers", "other"]),
            name=choice(NAMES),
            location=choice([None, "", " x", "north", "north town", "南 市"]),
            verified=choice([None, True, False]),
            **generate_counts("followers_count", "friends_count", "statuses_count"),
        )
        return row | {"is_teenager": int(row["id"] in (3, 7))}

    def generate_post() -> dict:
        return make.stored_post(
            choice(POSTS),
            choice(AUTHORS),
            created_at=chance.moment(),
            content=choice(TEXTS),
            content_topics=choice(TOPICS),
            pictures=choice([None, "", "a,b"]),
            **generate_counts("forward_count", "comment_count", "like_count"),
        )

    def generate_comment() -> dict:
        depth = choice([1, 1, 1, 1, 2, 2, 3])
        parent_id = choice(POSTS if depth == 1 else COMMENTS[:1] * 8 + COMMENTS[:20])
        return make.stored_comment(
            choice(COMMENTS[:12] * 6 + COMMENTS),
            parent_id,
            choice(ACCOUNTS),
            depth,
            created_at=chance.moment(),
            floor_number=choice([-1, 0, 1, 2, 3, 4, 9, 30, 2**40]),
            content=choice(TEXTS),
            screen_name=choice([*NAMES, f"user{choice(range(99))}"]),
            verified=choice([None, True, False]),
            **generate_counts(
                "reply_count",
                "like_count",
                "post_count",
                "followers_count",
                "fans_count",
            ),
        )

    full_board = [
        make.stored_rank(600 + rank, rank, field_id=9) for rank in range(1, 101)
    ]
    return {
        "stored_ranks": chance.stored(
            [generate_rank() for _ in range(160)] + full_board,
            ("board_date", "period_type", "field_id", "uid"),
        ),
        "stored_edges": chance.stored(
            [generate_edge() for _ in range(260)], ("friendship", "uid", "id")
        ),
        "stored_posts": chance.stored([generate_post() for _ in range(90)], ("mid",)),
        "stored_comments": chance.stored(
            [generate_comment() for _ in range(600)], ("comment_id",)
        ),
    }


def _generate_export_records(chance: _RandomDataGenerator) -> list[dict]:
    choice = chance.choice
    values_by_column = {
        "date": [*SHOWN_TIMES, *["2022-04-30 12:00:05"] * 6, " 2022-04-30 12:00:05"],
        "regist_time": ["2020-01-28", "2021-02-29", " 2020-01-28", ""],
        "verified": ["True", "False", "true", "1", ""],
        "comment_id": ["81234567890123456789.0", "12", ""],
    }

    def generate_record(header: list[str]) -> list:
        def generate_value(column: str):
            if column in ("uid", "followers_id", "fans_id"):
                return choice([*AUTHORS, "3.0", "-1", "", "nan"])
            return choice(values_by_column.get(column) or choice([COUNTS, TEXTS]))

        full_record = [generate_value(column) for column in header]
        return choice(
            [full_record] * 8
            + [header, full_record[: chance.randint(2, len(full_record))]]
        )

    def generate_file(
        path: str, separator: str, header: list[str], record_count: int = 25
    ) -> list[dict]:
        rows = make.file_records(
            path,
            separator,
            header,
            [generate_record(header) for _ in range(record_count)],
        )
        rows[0]["record"] = choice(["", "\N{BYTE ORDER MARK}"]) + rows[0]["record"]
        return rows

    return [
        *generate_file("a/users_info-20220401.csv", ",", make.PROFILE_HEADER, 12),
        *generate_file("a/users_info-20220410.csv", ",", make.PROFILE_HEADER),
        *generate_file("a/users_info-20220420.csv", ",", make.PROFILE_HEADER, 8),
        *generate_file("b-1.x/users_info-20220420.csv", ",", make.PROFILE_HEADER, 8),
        *generate_file(
            "a/fans-20220412.csv", "\t", ["followers_id", *make.ACCOUNT_HEADER]
        ),
        *generate_file(
            "a/followers-20220412.csv", "\t", ["fans_id", *make.ACCOUNT_HEADER]
        ),
        *generate_file("a/posts-20220414.csv", "\t", make.POST_HEADER),
        *generate_file("a/posts-20220415.csv", "\t", make.POST_HEADER, 0),
        *generate_file("a/posts-20221340.csv", "\t", make.POST_HEADER, 3),
        *generate_file("a/old_posts-20220414.csv", "\t", ["something", "else"], 3),
        *generate_file("a/first_comment-20220428.csv", "\t", make.COMMENT_HEADER),
        *generate_file(
            "a/20220418_week_top_100.csv", ",", ["field_name", "uid", "screen_name"]
        ),
        *generate_file("b/202203_month_top_100.csv", ",", ["uid", "score"]),
    ]
