"""Profile page extraction. The badge determines whether the person or organisation layout applies."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.binding import bind, with_columns_no_pushdown
from feedmill.functions.counts import captured_count, compact_count
from feedmill.functions.markup import (
    SCRIPT_LINE_BREAK,
    SCRIPT_TAB,
    extract_all_matches,
    join_with_commas,
    extract_first_match,
    unescape_slashes,
    replace_literal,
    script_pattern,
    without,
)
from feedmill.functions.payloads import check_required_columns
from feedmill.functions.times import strict_date
from feedmill.operators.picking import earliest
from feedmill.operators.sizing import repartition_small_input
from feedmill.schemas import (
    CAPTURE_ORDER_COLUMNS,
    PERSON_FIELDS,
    PROFILE_FIELDS,
    PROFILES,
)

# Mapping from the site's badge codes to authentication grades.
ORGANISATION_BADGE = "approve_co"
GRADES = {"approve": "黄V", "approve_gold": "红V", ORGANISATION_BADGE: "蓝V"}
OTHER_GRADE = "其他"

BADGE_PATTERN = script_pattern('class="W_icon icon_pf_{value}"')
PAGE_ID_PATTERN = r"\$CONFIG\['page_id'\]='([0-9]+)'"
DOMAIN_PATTERN = r"\$CONFIG\['domain'\]='([0-9]+)'"

PERSON, ORGANISATION = "person", "organisation"


def _remove_whitespace(text: Column) -> Column:
    return without(text, " ", SCRIPT_LINE_BREAK)


def _clean_url(text: Column) -> Column:
    return unescape_slashes(_remove_whitespace(text))


def _clean_affiliation(detail: Column) -> Column:
    """Return the link text and any trailing text as a single line."""
    name = extract_first_match(detail, script_pattern("<a{attributes}>{value}</a>"))
    trailing_text = extract_first_match(detail, script_pattern("</a>") + "(.*)")
    return replace_literal(
        _remove_whitespace(F.concat(name, trailing_text)), r"<br\/>", " "
    )


class FieldSpec(NamedTuple):
    """Extraction rule for a field: a ``script_pattern`` template and an optional cleaning function."""

    marker: str
    clean: Callable[[Column], Column] | None = None
    page: str = "info_page"
    repeated: bool = False

    def read(self) -> Column:
        """Extract and clean the first match, or all matches joined if ``repeated``; null if none."""
        matches = extract_all_matches(F.col(self.page), script_pattern(self.marker))
        value = join_with_commas(matches) if self.repeated else F.get(matches, 0)
        return bind(value, self.clean) if self.clean else value


def _make_detail_field(
    label: str, clean: Callable[[Column], Column] = _remove_whitespace
) -> FieldSpec:
    return FieldSpec(label + '：</span><span class="pt_detail">{value}</span>', clean)


def _make_link_field(label: str) -> FieldSpec:
    return FieldSpec(label + '：</span><a href="{skip}">{value}</a>', _clean_url)


def _counts(page_col: str) -> dict[str, FieldSpec]:
    labels = {"follower_num": "关注", "fans_num": "粉丝", "post_num": "帖子"}
    marker = '<strong{attributes}>{text}</strong><span class="S_txt2">'
    return {
        name: FieldSpec(marker + label, compact_count, page_col)
        for name, label in labels.items()
    }


# The site's markers and labels for each profile field.
_COMMON_FIELDS = {
    "authentication": FieldSpec('<div class="pf_intro" title="{value}">'),
    "growth_value": FieldSpec("成长值：<span{attributes}>{digits}", captured_count),
    "vip_rank": FieldSpec("W_icon icon_member{digits}", captured_count),
}
LAYOUTS: Mapping[str, Mapping[str, FieldSpec]] = {
    PERSON: {
        "screen_name": _make_detail_field("昵称"),
        "location": _make_detail_field(
            "所在地", lambda text: without(text, SCRIPT_LINE_BREAK)
        ),
        "sex": _make_detail_field("性别"),
        "sexual_orientation": _make_detail_field("性取向"),
        "marriage": _make_detail_field("感情状况"),
        "birthday": _make_detail_field("生日"),
        "blood_type": _make_detail_field("血型"),
        "blog": _make_link_field("博客"),
        "style_domain": _make_link_field("个性域名"),
        "intro": _make_detail_field("简介"),
        "regist_time": _make_detail_field(
            "注册时间", lambda text: strict_date(_remove_whitespace(text))
        ),
        "ip_region": FieldSpec('<span class="pt_detail ipRegion">{value}<span'),
        "company": _make_detail_field("公司", _clean_affiliation),
        "university": _make_detail_field("大学", _clean_affiliation),
        "tags": FieldSpec(
            'node-type="tag"{skip}</span>{value}</a>', _remove_whitespace, repeated=True
        ),
        **_COMMON_FIELDS,
        **_counts("info_page"),
    },
    ORGANISATION: {
        "screen_name": FieldSpec(
            '<h1 class="username">{value}</h1>',
            lambda text: F.coalesce(text, F.lit("")),
        ),
        "intro": FieldSpec('<p class="p_txt">{value}</p>'),
        "industry_category": FieldSpec(
            "行业类别</span>{value}</span>",
            lambda text: without(_remove_whitespace(text), SCRIPT_TAB),
        ),
        **_COMMON_FIELDS,
        **_counts("main_page"),
    },
}


def has_both_pages() -> Column:
    """Return whether a profile capture is valid, i.e. has both its main page and its info page."""
    return F.isnotnull("main_page") & F.isnotnull("info_page")


def extract_profile_fields(
    pages: DataFrame, fields: tuple[str, ...] = tuple(PROFILE_FIELDS)
) -> DataFrame:
    """Return one row per capture in either layout. Fields missing from its layout are null."""
    return _read(pages, LAYOUTS, fields)


def extract_personal_fields(pages: DataFrame) -> DataFrame:
    """Return one row per valid personal profile capture, skipping error pages (no page id)."""
    return _read(pages, {PERSON: LAYOUTS[PERSON]}, tuple(PERSON_FIELDS))


def extract_organisation_fields(pages: DataFrame) -> DataFrame:
    """Return one row per valid organisation profile capture."""
    layout = LAYOUTS[ORGANISATION]
    return _read(
        pages, {ORGANISATION: layout}, ("uid", "authentication_grade", *layout)
    )


def _read(
    pages: DataFrame,
    layouts: Mapping[str, Mapping[str, FieldSpec]],
    fields: tuple[str, ...],
) -> DataFrame:
    main_page = F.col("main_page")
    badge = F.col("_badge")
    valid_pages = repartition_small_input(pages.filter(has_both_pages()), "capture_id")
    layout = F.when(badge == ORGANISATION_BADGE, ORGANISATION).when(
        main_page.rlike(PAGE_ID_PATTERN), PERSON
    )
    with_badge = with_columns_no_pushdown(
        valid_pages, {"_badge": extract_first_match(main_page, BADGE_PATTERN)}
    )
    with_layout = with_columns_no_pushdown(with_badge, {"_layout": layout}).filter(
        F.col("_layout").isin(*layouts)
    )

    grade_exprs = [F.when(badge == code, grade) for code, grade in GRADES.items()]
    field_exprs = {
        "authentication_grade": F.coalesce(
            *grade_exprs, F.when(badge.isNotNull(), OTHER_GRADE)
        )
    }
    for name in fields:
        layout_exprs = [
            F.when(F.col("_layout") == layout_name, specs[name].read())
            for layout_name, specs in layouts.items()
            if name in specs
        ]
        if layout_exprs:
            field_exprs[name] = F.coalesce(*layout_exprs)
    return with_columns_no_pushdown(with_layout, field_exprs).select(
        "capture_id", *fields, "fetched_at"
    )


def page_ids(pages: DataFrame) -> DataFrame:
    """Return each author's latest page id and domain, which are required to request their feed."""
    main_page = F.col("main_page")
    with_ids = with_columns_no_pushdown(
        pages,
        {
            "page_id": extract_first_match(main_page, PAGE_ID_PATTERN),
            "domain": extract_first_match(main_page, DOMAIN_PATTERN),
        },
    )
    is_complete = F.isnotnull("page_id") & F.isnotnull("domain")
    latest = F.max(
        F.when(is_complete, F.struct(*CAPTURE_ORDER_COLUMNS, "page_id", "domain"))
    )
    return (
        with_ids.groupBy("uid")
        .agg(latest.alias("newest"))
        .select("uid", "newest.page_id", "newest.domain", "newest.fetched_at")
    )


def extract_valid_profiles(pages: DataFrame) -> DataFrame:
    """Return the rows of ``extract_profile_fields`` with no nulls in required columns."""
    return extract_profile_fields(pages).filter(
        check_required_columns(PROFILES.required).isNull()
    )


def get_first_valid_profiles(pages: DataFrame) -> DataFrame:
    """Return the earliest valid profile for each author."""
    return earliest(extract_valid_profiles(pages), PROFILES.key, CAPTURE_ORDER_COLUMNS)
