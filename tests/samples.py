"""Test data builders for captures and stored rows. All names, texts and addresses are synthetic."""

import csv
import html
import io
import itertools
import json
from datetime import date, datetime, timedelta

from feedmill.schemas import ACCOUNT_FIELDS, COMMENT_FIELDS, PERSON_FIELDS

START, END = date(2022, 4, 29), date(2022, 5, 1)
POSTED_AT = datetime(2022, 4, 30, 12)
CRAWLED_AT = datetime(2022, 5, 3)
FETCHED_AT = datetime(2022, 5, 9)
WEEK = {"board_date": "20220418", "period_type": "week"}

ERROR_PAGE = "<html><body>try again later</body></html>"
NO_REPLIES_RESPONSE = '{"ok":0,"msg":"暂无数据"}'

POST_HEADER = (
    "mid uid nick date app_source pictures content content_link content_topics urls "
    "forward_count comment_count like_count"
).split()
COMMENT_HEADER = ["mid", "comment_grade"] + [
    {"created_at": "date", "screen_name": "nick"}.get(name, name)
    for name in COMMENT_FIELDS
]
PROFILE_HEADER = list(PERSON_FIELDS)
ACCOUNT_HEADER = (
    " ".join(ACCOUNT_FIELDS).replace("created_at", "created_at following").split()
)

_capture_ids = itertools.count(1)


def capture(minute: float = 0, **columns) -> dict:
    fetched_at = FETCHED_AT + timedelta(minutes=minute)
    return {"capture_id": next(_capture_ids), "fetched_at": fetched_at, **columns}


def wrap_in_script(markup: str) -> str:
    escaped = markup.replace('"', r"\"").replace("/", r"\/")
    return f'<script>view({{"html":"{escaped}"}})</script>'


def entry(uid, rank=1, **changes) -> dict:
    defaults = {
        "screen_name": f"author {uid}",
        "score": 50.5,
        "last_rank": 3,
        "rank_up_down": "up",
    }
    return {"uid": uid and str(uid), "rank": rank, **defaults, **changes}


def first_board_page(entries=(), fields=((1, "cooking"),)) -> str:
    field_divs = [
        f'<div class="m-tag-box click-field" data-field-id="{field_id}">\n<b>{html.escape(name)}</b>'
        for field_id, name in fields
    ]
    buttons = [
        f'<button class="m-btn top-follow-btn" share-data="{html.escape(entry_json)}">+</button>'
        for entry_json in map(json.dumps, entries)
    ]
    unrelated_html = '<div class="m-tag-box"><b>all</b></div><button class="share-btn" share-data="{}">'
    return unrelated_html + "".join(field_divs + buttons)


def later_board_page(entries=()) -> str:
    by_rank = {str(90 - i): board_entry for i, board_entry in enumerate(entries)}
    return json.dumps({"code": 0, "data": {"rankData": by_rank or []}})


def board_page(page, body, field_id=1, **changes) -> dict:
    return capture(
        **{**WEEK, "field_id": field_id, "page": page, "body": body, **changes}
    )


def count_cells_html(follows="1", fans="2", posts="3") -> str:
    cells = zip((follows, fans, posts), ("关注", "粉丝", "帖子"))
    return "".join(
        f'<strong class="W_f18">{count}</strong><span class="S_txt2">{label}</span>'
        for count, label in cells
        if count is not None
    )


def main_page(badge=None, page_id="0077", domain="100", counts="") -> str:
    icon = f'<em class="W_icon icon_pf_{badge}"></em>' if badge else ""
    return (
        f"$CONFIG['page_id']='{page_id}';\n$CONFIG['domain']='{domain}';"
        + wrap_in_script(icon + counts)
    )


def profile_detail_html(label: str, value: str) -> str:
    return (
        f'<span class="pt_title">{label}：</span><span class="pt_detail">{value}</span>'
    )


def profile_page(uid, info: str | None, minute=0, **main_page_kwargs) -> dict:
    return capture(
        minute,
        uid=uid,
        main_page=main_page(**main_page_kwargs),
        info_page=info and wrap_in_script(info),
    )


def user(account, **changes) -> dict:
    return {
        "id": account,
        "idstr": str(account),
        "name": f"account {account}",
        **changes,
    }


def edge_page(uid, users, page=1, total=1000, **changes) -> dict:
    body = json.dumps({"users": users, "total_number": total})
    request = {"uid": uid, "friendship": "fans", "layout": "json", "page": page}
    return capture(**{**request, "body": body, **changes})


def item(
    mid,
    posted_at="2022-04-30 12:00",
    nick="writer",
    pinned=False,
    images=1,
    counts=(1, 2, 3),
):
    nodes = zip(("forward_btn_text", "comment_btn_text", "like_status"), counts)
    parts = [
        '<div action-data="cur_visible=0"   ',
        'feedtype="top" ' if pinned else "",
        f'mid="{mid}">' if mid else ">",
        *[f'<img class="p" src="https://img.example/{i}.jpg">' for i in range(images)],
        "" if nick is None else f'<a nick-name="{nick}" title="not a time"></a>',
        f'<div class="WB_from S_txt2"><a title="{posted_at}"></a><a action-type="app_source">phone</a>',
        *[
            f'<i node-type="{node}"><em>{count}</em></i>'
            for node, count in nodes
            if count is not None
        ],
        '<div node-type="feed_list_repeat"></div>',
    ]
    return "".join(parts)


def feed_page(uid, items=(), page=1, chunk=0, **changes) -> dict:
    request = {
        "uid": uid,
        "start_date": START,
        "end_date": END,
        "page": page,
        "chunk": chunk,
    }
    return capture(**{**request, "body": wrap_in_script("".join(items)), **changes})


def long_text(mid, markup="some text", **changes) -> dict:
    return capture(
        **{"mid": mid, "body": json.dumps({"data": {"html": markup}}), **changes}
    )


def comment(comment_id, uid=900, **changes) -> dict:
    defaults = {
        "created_at": "Sat Apr 30 13:00:00 +0800 2022",
        "floor_number": 1,
        "text": "nice",
    }
    return {
        "id": comment_id,
        "user": {"id": uid, "screen_name": "reader"},
        **defaults,
        **changes,
    }


def comment_page(depth, parent_id, comments=(), cursor=-1, max_id=0, **changes) -> dict:
    payload = {"data": list(comments), "max_id": max_id}
    body = json.dumps({"ok": 1, **({"data": payload} if depth == 1 else payload)})
    request = {"depth": depth, "parent_id": parent_id, "page_cursor": cursor}
    return capture(**{**request, "body": body, **changes})


def format_delimited_record(fields, separator: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def file_records(path: str, separator: str, header, records) -> list[dict]:
    """Build a file's archive rows. Each record is a list of fields or a dict keyed by header name."""
    rows = [
        [record.get(name) for name in header] if isinstance(record, dict) else record
        for record in (header, *records)
    ]
    return [
        {
            "path": path,
            "record_no": record_no,
            "record": format_delimited_record(fields, separator),
        }
        for record_no, fields in enumerate(rows)
    ]


def stored_rank(uid, curr_rank=1, **changes) -> dict:
    defaults = {
        "field_id": 1,
        "field_name": "cooking",
        "screen_name": "author",
        "score": 50.0,
    }
    return {
        **WEEK,
        "uid": uid,
        "curr_rank": curr_rank,
        "crawled_at": CRAWLED_AT,
        **defaults,
        **changes,
    }


def stored_edge(uid, account, friendship="fans", **changes) -> dict:
    return {
        "friendship": friendship,
        "uid": uid,
        "crawled_at": CRAWLED_AT,
        **user(account, **changes),
    }


def stored_post(mid, uid, **changes) -> dict:
    defaults = {
        "screen_name": "writer",
        "created_at": POSTED_AT,
        "crawled_at": CRAWLED_AT,
    }
    return {"mid": mid, "uid": uid, **defaults, **changes}


def stored_comment(comment_id, parent_id, uid=900, depth=1, **changes) -> dict:
    thread_fields = {
        "comment_id": comment_id,
        "depth": depth,
        "parent_id": parent_id,
        "floor_number": 1,
    }
    defaults = {
        "uid": uid,
        "screen_name": "reader",
        "created_at": POSTED_AT,
        "crawled_at": CRAWLED_AT,
    }
    return {**thread_fields, **defaults, **changes}


def completion_record(uid, stage, start=START, end=END) -> dict:
    return {"uid": uid, "info_type": stage, "start_date": start, "end_date": end}
