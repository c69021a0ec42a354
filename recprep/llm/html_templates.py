"""Extract the main text of web pages by inferring each host's template from its pages.

Tokens that occur equally often on every page of a host form an equivalence class. Large, frequent
classes that are consistently ordered and nested make up the template, and the text between their
tokens fills its slots (Arasu and Garcia-Molina, "Extracting structured data from web pages",
SIGMOD 2003). The article is the innermost template element whose slots contain most of the
non-template text, excluding slots that are mostly links or marked as boilerplate (menus, ads, etc.).

Edge cases: null or empty HTML produces empty text, and long or malformed pages are parsed in full.
Pages whose URL is null or has no host are grouped as one host. A host with few pages gets a
markup-only template. Duplicate pages count once, so their article is not mistaken for template
text. Each row gets a result, even if its id is null or duplicated. If candidate elements tie on
depth, the first is the article. Empty input produces an empty result. Other columns are ignored,
regardless of their names.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    every,
    lit,
    lower,
    posexplode,
    regexp_extract,
    row_number,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from recprep.llm.batches import make_text_udf
from recprep.llm.html_tokens import (
    CLOSE_TAG_CODE,
    CONTAINER_TAGS,
    TOKEN_HALF_BITS,
    OPEN_TAG_CODE,
    Token,
    tokenize_page,
)
from recprep.operators.skew import skew_join
from recprep.runtime import materialize, materialize_with_size

# Frequent classes occur on at least MIN_SUPPORT of a host's pages. Text also needs MIN_PAGES pages.
MIN_SUPPORT = 0.2
MIN_PAGES = 4

MAIN_CONTENT_RATIO = 0.6
MENU_LINK_DENSITY = 0.8

_TOKEN_STATS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "class_id": pa.int64(),
        "token": pa.int64(),
        "place": pa.int32(),
        "parent": pa.int64(),
        "pages": pa.float64(),
        "share": pa.float64(),
        "plain": pa.float64(),
        "linked": pa.float64(),
    }
)
_FILLED_SLOTS_TYPE = pa.list_(
    pa.struct({"slot": pa.int64(), "text": pa.string(), "main": pa.bool_()})
)
_OUT_OF_ORDER = -1


def _host() -> Column:
    return lower(
        coalesce(regexp_extract("url", r"//(?:[^/?#@]*@)?([^/?#:]*)", 1), lit(""))
    )


def _html() -> Column:
    return coalesce(col("html"), lit(""))


def _is_text() -> Column:
    return ~col("token").bitwiseAND(CLOSE_TAG_CODE).isin(OPEN_TAG_CODE, CLOSE_TAG_CODE)


def _parse_layout(html: str) -> tuple[list, list, list]:
    """Return token codes and their non-link and link character counts (zero for boilerplate)."""
    tokens = tokenize_page(html)
    plain_lengths = [
        0 if token.furniture else len(token.text) - token.linked for token in tokens
    ]
    link_lengths = [0 if token.furniture else token.linked for token in tokens]
    return [token.code for token in tokens], plain_lengths, link_lengths


def infer_templates(
    pages: DataFrame, min_support: float = MIN_SUPPORT, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Infer each host's template from (url, html) rows.

    Returns (host, class_id, parent, place, token, last, role) for each template token. ``place`` is
    the token's position in its class, ``parent`` is the enclosing class, and ``role`` is "main" or
    "menu" on the opening token of an element classified as such. Every step aggregates by token or
    runs per page, so a host's pages never need to be collected in a single task.
    """
    layout_udf = make_text_udf(
        _parse_layout, "tokens array<long>, plain array<int>, linked array<int>"
    )
    parsed = pages.select(_host().alias("host"), layout_udf(_html()).alias("layout"))
    layouts = materialize(parsed.select("host", "layout.*").distinct())
    classes = _find_frequent_classes(layouts, min_support, min_pages)
    host_classes = materialize_with_size(
        classes.groupBy("host").agg(collect_list("members").alias("classes"))
    )
    token_stats = skew_join(layouts, host_classes, ["host"]).mapInArrow(
        _collect_token_stats, from_arrow_schema(_TOKEN_STATS_SCHEMA)
    )
    return _resolve_class_nesting(token_stats)


def _find_frequent_classes(
    layouts: DataFrame, min_support: float, min_pages: int
) -> DataFrame:
    """Find the frequent equivalence classes as (host, members) rows.

    A host's classes contain at most 1 / ``min_support`` times as many tokens as its average page.
    Occurrence vectors are never materialized. Each is identified by its dot product with a random
    vector (the sum of page hashes over the token's occurrences), which allows map-side aggregation.
    """
    page_hash = xxhash64("tokens").cast("decimal(19, 0)")
    # Emit each token once per occurrence, plus once per page to count the pages it appears on.
    exploded = posexplode(concat("tokens", array_distinct("tokens"))).alias(
        "at", "token"
    )
    is_occurrence = col("at") < col("length")
    vectors = (
        layouts.withColumns({"page": page_hash, "length": F.size("tokens")})
        .select("host", "page", "length", exploded)
        .groupBy("host", "token")
        .agg(
            F.sum(when(is_occurrence, col("page"))).alias("vector"),
            count_if(~is_occurrence).alias("on"),
        )
        .where(~_is_text() | (col("on") >= min_pages))
    )
    return (
        skew_join(
            materialize(vectors),
            materialize_with_size(layouts.groupBy("host").count()),
            ["host"],
        )
        .where(col("on") >= min_support * col("count"))
        .groupBy("host", "vector")
        .agg(
            collect_list("token").alias("members"), every(_is_text()).alias("text_only")
        )
        .where(~col("text_only"))
    )


def _collect_token_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collect the observed positions and element text statistics of frequent-class tokens."""
    for batch in batches:
        class_cache, totals = {}, defaultdict(lambda: (0.0,) * 4)
        columns = ("host", "classes", "tokens", "plain", "linked")
        for host, classes, *layout in zip(
            *(batch[name] for name in columns), strict=True
        ):
            if (host := host.as_py()) not in class_cache:
                class_info = (
                    (min(members), len(members), members) for members in classes.as_py()
                )
                class_cache[host] = {
                    token: (c, size)
                    for c, size, members in class_info
                    for token in members
                }
            tokens, plain_lengths, link_lengths = (
                column.values.to_numpy().tolist() for column in layout
            )
            element_stats = _element_text_stats(
                tokens, plain_lengths, link_lengths, class_cache[host]
            )
            for occurrence in _find_token_occurrences(tokens, class_cache[host]):
                stats = element_stats.pop(occurrence[1], None)
                previous = totals[host, *occurrence]
                if stats:
                    totals[host, *occurrence] = tuple(
                        map(sum, zip(previous, stats, strict=True))
                    )
        rows = [key + stats for key, stats in totals.items()]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_TOKEN_STATS_SCHEMA))
        )


def _find_token_occurrences(
    tokens: list[int], class_by_token: dict[int, tuple[int, int]]
) -> set[tuple]:
    """Return (class, token, position, parent class) tuples for one page.

    A class that overlaps another without nesting is flagged with the position ``_OUT_OF_ORDER``.
    """
    counts = Counter()
    stack = []
    misnested = set()
    occurrences = set()
    for token in filter(class_by_token.__contains__, tokens):
        class_id, size = class_by_token[token]
        position = counts[class_id] % size
        counts[class_id] += 1
        if class_id in misnested:
            occurrences.add((class_id, token, _OUT_OF_ORDER, None))
            continue
        if position == 0:
            stack.append(class_id)
        while stack[-1] != class_id:
            misnested.add(stack.pop())
        occurrences.add(
            (class_id, token, position, stack[-2] if len(stack) > 1 else None)
        )
        if position == size - 1:
            stack.pop()
    return occurrences


def _element_text_stats(
    tokens: list[int],
    plain_lengths: list[int],
    link_lengths: list[int],
    class_by_token: dict,
) -> dict[int, tuple]:
    """Compute statistics on the non-template text in each template element.

    Each tuple holds whether the page has any such text outside links, the element's fraction of
    that text, and the element's non-link and link character counts.
    """
    plain_total = link_total = 0
    element_plain = Counter()
    element_links = Counter()
    for token, plain_chars, link_chars in zip(
        tokens, plain_lengths, link_lengths, strict=True
    ):
        kind = token & CLOSE_TAG_CODE
        if token not in class_by_token:
            plain_total, link_total = plain_total + plain_chars, link_total + link_chars
        elif kind in (OPEN_TAG_CODE, CLOSE_TAG_CODE):
            sign = -1 if kind == OPEN_TAG_CODE else 1
            element_plain[token - kind] += sign * plain_total
            element_links[token - kind] += sign * link_total
    return {
        code: (plain_total > 0, chars / max(plain_total, 1), chars, element_links[code])
        for code, chars in element_plain.items()
    }


def _resolve_class_nesting(token_stats: DataFrame) -> DataFrame:
    """Keep classes that are consistently ordered and nested on all pages, and split the rest.

    An invalid class is split into one class per element. An element keeps its text token only if
    it has exactly one.
    """
    # Small samples are unreliable, so with few pages the article must hold nearly all the text.
    main_threshold = MAIN_CONTENT_RATIO * F.sum("pages") + 0.75 * (
        1 - MAIN_CONTENT_RATIO
    )
    mostly_links = F.sum("linked") > MENU_LINK_DENSITY * (
        F.sum("linked") + F.sum("plain")
    )
    tokens = token_stats.groupBy("host", "class_id", "token").agg(
        F.min("place").alias("place"),
        F.min("parent").alias("parent"),
        ((F.min("place") == F.max("place")) & (F.min("place") != _OUT_OF_ORDER)).alias(
            "steady"
        ),
        when(mostly_links, "menu")
        .when(F.sum("share") >= main_threshold, "main")
        .alias("role"),
    )
    class_window = Window.partitionBy("host", "class_id")
    is_valid = col("valid")
    element_code = shiftleft(shiftright("token", TOKEN_HALF_BITS), TOKEN_HALF_BITS)
    regrouped = tokens.withColumn(
        "valid", every("steady").over(class_window)
    ).withColumns(
        {
            "class_id": when(
                is_valid, F.min(when(~_is_text(), element_code)).over(class_window)
            ),
            "parent": when(is_valid, col("parent")),
            "order": when(is_valid, col("place")).otherwise(col("token")),
        }
    )
    return (
        regrouped.withColumn("class_id", coalesce("class_id", element_code))
        .withColumn("texts", count_if(_is_text()).over(class_window))
        .where(is_valid | ~_is_text() | (col("texts") == 1))
        .withColumn("place", row_number().over(class_window.orderBy("order")) - 1)
        .withColumn("last", col("place") == count("*").over(class_window) - 1)
        .select("host", "class_id", "parent", "place", "token", "last", "role")
    )


def _find_main_element(tokens: list[Token], template: dict[int, dict]) -> int:
    """Return the code of the page's deepest main element, stopping early at a main ``article``."""
    best_code, best_depth, depth = OPEN_TAG_CODE, 0, 0
    for token in tokens:
        kind = token.code & CLOSE_TAG_CODE
        depth += (kind == OPEN_TAG_CODE) - (kind == CLOSE_TAG_CODE)
        entry = template.get(token.code)
        if (
            entry
            and entry["role"] == "main"
            and token.tag in CONTAINER_TAGS
            and depth > best_depth
        ):
            best_code, best_depth = token.code, depth
            if token.tag == "article":
                break
    return best_code


def _fill_slots(html: str, template: dict[int, dict]) -> list[tuple[int, str, bool]]:
    tokens = tokenize_page(html)
    article = _find_main_element(tokens, template)
    blocks = []
    slot_stack = [OPEN_TAG_CODE]
    open_menus = set()
    in_article = False
    for token in tokens:
        if token.code in (article, article + CLOSE_TAG_CODE):
            in_article = token.code == article
        entry = template.get(token.code)
        if entry is None:
            if token.text:
                is_main = (in_article or token.tag == "h1") and not (
                    token.furniture or open_menus
                )
                blocks.append((slot_stack[-1], token.text, is_main))
            continue
        if entry["place"] > 0 and len(slot_stack) > 1:
            slot_stack.pop()
        if not entry["last"]:
            slot_stack.append(token.code)
        if (
            entry["role"] == "menu"
            and in_article
            and token.code != article
            and token.tag != "h1"
        ):
            open_menus.add(token.code)
        open_menus.discard(token.code - CLOSE_TAG_CODE)
    return blocks


def _fill_pages(hosts: pa.Array, pages: pa.Array, templates: pa.Array) -> pa.Array:
    template_cache, page_slots = {}, []
    for host, html, template in zip(hosts.to_pylist(), pages, templates, strict=True):
        if host not in template_cache:
            template_cache[host] = {
                entry["token"]: entry for entry in template.as_py() or []
            }
        page_slots.append(
            pa.array(
                [_fill_slots(html.as_py(), template_cache[host])], _FILLED_SLOTS_TYPE
            )
        )
    return pa.concat_arrays(page_slots)


def extract_slots(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return (page_id, url, slots), listing non-template blocks as (slot, text, main) in order.

    A slot is identified by the template token it follows. ``templates`` may come from an earlier
    crawl. For hosts without a template, all text not marked as boilerplate is main text.
    """
    entries = collect_list(struct("token", "place", "last", "role")).alias("template")
    rows = pages.select("page_id", "url", _host().alias("host"), _html().alias("html"))
    fill_udf = arrow_udf(_fill_pages, from_arrow_type(_FILLED_SLOTS_TYPE))
    joined = skew_join(
        rows,
        materialize_with_size(templates.groupBy("host").agg(entries)),
        ["host"],
        "left",
    )
    return joined.select(
        "page_id", "url", fill_udf("host", "html", "template").alias("slots")
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return (page_id, url, text) for each row, joining the article's blocks with blank lines."""
    slots = extract_slots(
        pages, infer_templates(pages) if templates is None else templates
    )
    main_blocks = F.filter("slots", lambda slot: slot["main"])
    return slots.select(
        "page_id", "url", array_join(main_blocks["text"], "\n\n").alias("text")
    )
