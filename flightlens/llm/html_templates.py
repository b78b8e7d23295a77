"""Extract the main text of web pages by inferring each host's template.

Tokens that a template emits together occur equally often on every page, so they share an occurrence
vector. Such an equivalence class is part of a template if it contains markup, occurs on at least
``min_pages`` distinct pages of its host and has a consistent token order. A host may therefore have
any number of layouts. Classes form a hierarchy: the parent of a class is the class of its enclosing
element, and its text tokens are boilerplate only if its own elements enclose all of them. All other
text is slot content.

The article is the element enclosing the slot with the most text across the host's pages, and
includes every slot inside it, however short. Markup that identifies menus, ads or comments is used
only to decide which variable slots to skip, which the template cannot determine. If a page deviates
from the template, or its host has too few pages to infer one, the page's own text lengths are used
instead of the host's.

Only classes, layouts and single pages are collected in memory, never a whole host. A null or empty
page gives empty text, a very long page is parsed in full, and invalid UTF-8 is replaced with
U+FFFD. Ties between slots go to the first. Pages without a host in their ``url`` have no template.
Every row gets a result regardless of its ``page_id``, and duplicate pages count once during
inference. Output columns overwrite existing columns of the same name. Empty input gives an empty
result.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from flightlens.llm.html_tokens import CONTAINER_TAGS, Token, tokenize
from flightlens.llm.partitioning import join_lookup, unique_column_name
from flightlens.shipping import distribute_library
from flightlens.sources.scratch import materialize

MIN_PAGES = 3

# Role of a synthetic token present on every page, whose slot covers all of the page's text.
_PAGE_LEVEL_ROLE = -1
# Tags that HTML defines as a complete article, and as part of a larger element, respectively.
_WHOLES = ("article", "main")
_PARTS = ("section", "tbody", "tr")

_EXTRACTED_TEXT_TYPE = pa.struct(
    [("text", pa.string()), ("n_template_tokens", pa.int32())]
)
_TOKEN_FIELDS = [("role", pa.int64()), ("parent", pa.int64()), ("is_text", pa.bool_())]
_OCCURRENCES_TYPE = pa.list_(
    pa.struct([*_TOKEN_FIELDS, ("times", pa.int32()), ("weight", pa.int64())])
)
_NESTING_TYPE = pa.list_(
    pa.struct(
        [
            ("class_id", pa.int64()),
            ("roles", pa.list_(pa.int64())),
            ("parent_class", pa.int64()),
            ("encloses", pa.bool_()),
        ]
    )
)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add ``text``, the article's blocks joined by newlines, to pages with ``url`` and ``html``.

    ``n_template_tokens`` counts the page's distinct tokens that match its host's template. If
    ``templates`` is not provided, it is inferred from ``pages``.
    """
    occurrences_df = _token_occurrences(pages)
    template_col = unique_column_name(pages, "template")
    templates = (
        _infer_from_occurrences(occurrences_df, MIN_PAGES)
        if templates is None
        else templates
    )
    slot_sizes_df = materialize(
        templates.select(_token_key().alias("key"), "slot_chars")
    )
    # Attach only the template entries that each page needs: its own text tokens and slots.
    is_text_or_slot = col("is_text") | (col("weight") > 0)
    entries = collect_list(when(is_text_or_slot, struct("role", "slot_chars")))
    page_templates_df = materialize(
        join_lookup(occurrences_df, _token_key(), slot_sizes_df, col("page"), lit(48))
        .where(col("slot_chars").isNotNull())
        .groupBy(col("page").alias("key"))
        .agg(
            struct(count("*").alias("size"), entries.alias("entries")).alias(
                template_col
            )
        )
    )

    def extract_page(html: str | None, template: dict | None) -> tuple[str, int]:
        n_tokens, page_entries = template.values() if template else (0, ())
        return (
            _extract_article_text(
                tokenize(html), dict(entry.values() for entry in page_entries)
            ),
            n_tokens,
        )

    @arrow_udf(from_arrow_type(_EXTRACTED_TEXT_TYPE))
    def extract_batch(html: pa.Array, page_templates: pa.Array) -> pa.Array:
        pairs = zip(html, page_templates)
        return pa.array(
            [extract_page(page.as_py(), template.as_py()) for page, template in pairs],
            _EXTRACTED_TEXT_TYPE,
        )

    row_bytes = 80 + 32 * size(col(template_col)["entries"])
    return (
        join_lookup(pages, _page_key(), page_templates_df, col("url"), row_bytes)
        .withColumn(template_col, extract_batch(make_valid_utf8("html"), template_col))
        .withColumns(
            {name: col(template_col)[name] for name in _EXTRACTED_TEXT_TYPE.names}
        )
        .drop(template_col)
    )


def infer_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Infer each host's template and return one row per template token.

    ``host``, ``role``, ``parent`` and ``is_text`` describe the token, ``class_id`` is its
    equivalence class and ``parent_class`` is the enclosing class. ``slot_chars`` is the mean length
    of the text directly inside an element, excluding template text.
    """
    return _infer_from_occurrences(_token_occurrences(pages), min_pages)


def _host() -> Column:
    authority_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#\s]+)"
    return nullif(lower(regexp_extract("url", authority_pattern, 1)), lit(""))


def _page_key() -> Column:
    return xxhash64(_host(), "html")


def _token_key() -> Column:
    return xxhash64("host", "role")


def _token_occurrences(pages: DataFrame) -> DataFrame:
    """Return one row per distinct page and role. ``place`` orders roles by first occurrence."""
    distribute_library()

    @arrow_udf(from_arrow_type(_OCCURRENCES_TYPE))
    def count_tokens(html: pa.Array) -> pa.Array:
        return pa.array(
            (_count_tokens(tokenize(page.as_py())) for page in html), _OCCURRENCES_TYPE
        )

    valid_df = pages.select(
        _host().alias("host"), _page_key().alias("page"), "html"
    ).dropna()
    counts_df = valid_df.select(
        "host", "page", count_tokens(make_valid_utf8("html")).alias("all")
    )
    deduplicated_df = materialize(counts_df.dropDuplicates(["page"]))
    exploded_df = deduplicated_df.select(
        "host", "page", posexplode("all").alias("place", "token")
    )
    return exploded_df.select("host", "page", "place", "token.*")


def _infer_from_occurrences(occurrences_df: DataFrame, min_pages: int) -> DataFrame:
    tokens_df = materialize(_assign_equivalence_classes(occurrences_df, min_pages))
    candidates_df = tokens_df.join(
        _build_class_hierarchy(occurrences_df, tokens_df), "class_id"
    )
    template_df = materialize(candidates_df.where(col("encloses") | ~col("is_text")))
    parent_roles = explode(array("parent", lit(_PAGE_LEVEL_ROLE))).alias("role")
    fixed_text_by_role = (
        template_df.where("is_text")
        .select("host", parent_roles, "weight")
        .groupBy("host", "role")
    )
    variable_chars = col("weight") - coalesce("fixed", lit(0))
    joined_df = template_df.join(
        fixed_text_by_role.agg(F.sum("weight").alias("fixed")), ["host", "role"], "left"
    )
    return joined_df.select(
        "host",
        *(name for name, _ in _TOKEN_FIELDS),
        "class_id",
        "parent_class",
        when(col("is_text"), 0.0)
        .otherwise(variable_chars / col("support"))
        .alias("slot_chars"),
    )


def _assign_equivalence_classes(occurrences_df: DataFrame, min_pages: int) -> DataFrame:
    """Assign tokens to classes, keeping classes that contain markup and meet ``min_pages``.

    Each occurrence vector is reduced to an order-independent hash, so it is never collected and a
    host's pages may be spread across any number of tasks. A class is never larger than a page.
    """
    tokens_df = occurrences_df.groupBy("host", "role").agg(
        bit_xor(xxhash64("page", "times")).alias("class_id"),
        count("*").alias("support"),
        F.sum("weight").alias("weight"),
        F.max("parent").alias("parent"),
        F.max("is_text").alias("is_text"),
    )
    is_text_only = F.min("is_text").over(Window.partitionBy("class_id"))
    frequent_df = tokens_df.where(col("support") >= min_pages)
    return (
        frequent_df.withColumn("only_text", is_text_only)
        .where("NOT only_text")
        .drop("only_text")
    )


def _build_class_hierarchy(
    occurrences_df: DataFrame, tokens_df: DataFrame
) -> DataFrame:
    """Return the classes with a consistent token order, along with their nesting.

    Layouts are deduplicated so that each is processed only once.
    """

    @arrow_udf(from_arrow_type(_NESTING_TYPE))
    def compute_nesting(layouts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_page_nesting(layout.as_py()) for layout in layouts), _NESTING_TYPE
        )

    classes_df = tokens_df.select(_token_key().alias("key"), "class_id")
    member = struct(*(name for name, _ in _TOKEN_FIELDS), "class_id").alias("member")
    sorted_members = sort_array(collect_list(struct("place", member)))["member"]
    layouts_df = (
        join_lookup(occurrences_df, _token_key(), classes_df, col("page"), lit(48))
        .where(col("class_id").isNotNull())
        .groupBy("page")
        .agg(sorted_members.alias("layout"))
        .select("layout")
        .distinct()
    )
    return (
        layouts_df.select(inline(compute_nesting("layout")))
        .groupBy("class_id")
        .agg(
            (F.min(xxhash64("roles")) == F.max(xxhash64("roles"))).alias("is_ordered"),
            F.min("parent_class").alias("parent_class"),
            F.min("encloses").alias("encloses"),
        )
        .where("is_ordered")
    )


def _compute_page_nesting(layout: list[dict]) -> list[tuple]:
    """Return each class's id, ordered roles, parent class and whether it encloses all its text.

    A class that does not enclose its text is a frequently duplicated article that occurs on the
    same pages as some markup of its own.
    """
    tokens_by_class = defaultdict(list)
    children = defaultdict(list)
    for token in layout:
        tokens_by_class[token["class_id"]].append(token)
        children[token["parent"]].append(token)
    class_by_role = {token["role"]: token["class_id"] for token in layout}
    stack = [(token, 1) for token in layout if token["parent"] not in class_by_role]
    open_counts, non_enclosing = Counter(), set()
    while stack:
        token, delta = stack.pop()
        if not token["is_text"]:
            open_counts[token["class_id"]] += delta
            if delta > 0:
                stack += [
                    (token, -1),
                    *((child, 1) for child in children[token["role"]]),
                ]
        elif not open_counts[token["class_id"]]:
            non_enclosing.add(token["class_id"])
    return [
        (
            class_id,
            [t["role"] for t in members],
            class_by_role.get(members[0]["parent"]),
            class_id not in non_enclosing,
        )
        for class_id, members in tokens_by_class.items()
    ]


def _count_tokens(tokens: list[Token]) -> list[tuple]:
    """Compute the occurrence count and text weight of each role.

    A text token's weight is added to its own role, its parent element and the page-level role.
    """
    counts = Counter(token.role for token in tokens)
    weights = Counter()
    for token, is_content in zip(tokens, _non_boilerplate_mask(tokens)):
        if is_content and token.weight:
            for role in (token.role, tokens[token.parent].role, _PAGE_LEVEL_ROLE):
                weights[role] += token.weight
    fields_by_role = {t.role: (tokens[t.parent].role, not t.tag) for t in tokens}
    fields_by_role |= dict.fromkeys((tokens[0].role, _PAGE_LEVEL_ROLE), (None, False))
    return [
        (role, *fields, counts[role] or 1, weights[role])
        for role, fields in fields_by_role.items()
    ]


def _non_boilerplate_mask(tokens: list[Token]) -> list[bool]:
    """Return a mask that is True for tokens outside boilerplate elements.

    A container wrapping an ``h1`` or ``main`` element is not boilerplate, even if marked as such.
    """
    wraps_content = [token.tag in ("h1", "main") for token in tokens]
    for index in range(len(tokens) - 1, 0, -1):
        wraps_content[tokens[index].parent] |= wraps_content[index]
    mask = [True]
    for token, is_wrapper in zip(tokens[1:], wraps_content[1:]):
        is_boilerplate = token.chrome and not (
            is_wrapper and token.tag in CONTAINER_TAGS
        )
        mask.append(mask[token.parent] and not is_boilerplate)
    return mask


def _extract_article_text(tokens: list[Token], template: dict[int, float]) -> str:
    text_tokens = [
        t
        for t, is_content in zip(tokens, _non_boilerplate_mask(tokens))
        if is_content and not t.tag
    ]
    slots = [token for token in text_tokens if token.role not in template]
    if not slots and not template.get(_PAGE_LEVEL_ROLE):
        # All of the host's pages have the same article, so it was misclassified as template text.
        slots, template = text_tokens, {}
    if not slots:
        return ""
    slot_sizes = Counter()
    for slot in slots:
        slot_sizes[tokens[slot.parent].role] += slot.weight
    largest_role = max(
        slot_sizes, key=lambda role: template.get(role, slot_sizes[role])
    )
    article_idx = _find_article_container(tokens, slots, largest_role)
    in_article = [article_idx == 0]
    for index, token in enumerate(tokens[1:], start=1):
        in_article.append(index == article_idx or in_article[token.parent])
    return "\n".join(slot.text for slot in slots if in_article[slot.parent])


def _find_article_container(tokens: list[Token], slots: list[Token], role: int) -> int:
    """Return the index of the article element enclosing the slots with the given role.

    Prefer an ``article`` or ``main`` ancestor. Otherwise use the innermost container that includes
    the headline and has no similar sibling, falling back to the root.
    """

    def iter_ancestors(index: int) -> Iterator[int]:
        while index:
            yield index
            index = tokens[index].parent

    slot_parents = [slot.parent for slot in slots]
    first, *_, last = sorted(
        2 * [index for index in slot_parents if tokens[index].role == role]
    )
    # Elements precede their descendants, so these are the common ancestors of all matching slots.
    candidates = [index for index in iter_ancestors(last) if index <= first]
    if article_indices := [
        index for index in candidates if tokens[index].tag in _WHOLES
    ]:
        return article_indices[0]

    has_similar_slots = [False] * len(tokens)
    for index in (slot.parent for slot in slots if slot.weight):
        has_similar_slots[index] |= tokens[index].tag == tokens[first].tag
    for index in range(len(tokens) - 1, 0, -1):
        has_similar_slots[tokens[index].parent] |= has_similar_slots[index]
    sibling_counts = Counter(
        (t.parent, t.kind)
        for t, has_slots in zip(tokens[1:], has_similar_slots[1:])
        if has_slots
    )
    headline_idx = max(
        (i for i in slot_parents if i <= first and tokens[i].tag == "h1"), default=first
    )
    for index in candidates:
        token = tokens[index]
        is_standalone = token.tag in CONTAINER_TAGS and token.tag not in _PARTS
        if (
            is_standalone
            and index <= headline_idx
            and sibling_counts[token.parent, token.kind] == 1
        ):
            return index
    return 0
