"""Detect benchmark items in documents using native Spark SQL, even if numbers, names or units were changed.

A text's *template* replaces each number, name and unit with a typed placeholder, a *slot*. Token windows
(n-grams) of the document templates are hash-joined with those of the benchmark. Windows that match an item at
the same document offset form an *alignment*, whose slot values are then checked for consistency. Inserted or
deleted words shift the rest of an item, so alignments at nearby offsets are merged.

Windows shared by many items, such as an instruction line, are *boilerplate* and are excluded from that join to
bound its fan-out. An item that contains boilerplate is also matched in full, using its rarest window as the seed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.frames import (
    aggregate,
    add_or_replace_columns,
    add_pushdown_barrier,
    add_columns,
    first_per_key,
    lookup,
    project,
    union,
)
from leadmill.functions.sql import case_when, is_in, literal, literal_list, struct
from leadmill.key_sets import apply_bloom_filter
from leadmill.llm.expressions import let
from leadmill.llm.rows import DOC_KEY_COLUMNS, PassthroughTable, join_on_doc_key, keyed
from leadmill.llm.scratch import ScratchDirectory, materialize_parquet

_NUMERAL_PATTERN = "[0-9]++(?:[.,][0-9]++)*+"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}]+|{_NUMERAL_PATTERN}|[\p{{Sc}}%°]"
_IRREGULAR_SPACING_PATTERN = literal(r"[\s-]{2,}|[\t-\r-]")
_PLAIN, _NUMBER, _UNIT, _NAME = range(4)
_IS_SLOT = f"code > {_PLAIN} AND code <= {_NAME}"
_CONSECUTIVE_CAPITALIZED_PATTERN = literal(
    r"\p{Lu}(?<!\p{L}\p{Lu})[\p{L}\p{M}]*+[\s-]++\p{Lu}"
)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
# Units of length, mass, volume, time, speed, temperature, percentage and currency.
UNITS = """
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
    inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml l liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph ° degree degrees celsius fahrenheit % percent
    $ € £ ¥ dollar dollars euro euros cent cents yen""".split()
# Words that are never treated as names, even when capitalized at the start of a sentence.
SENTENCE_OPENERS = """
    a an the this that these those there each every all some he she it we you they his her its their
    and but or so if then when while after before because in on at to of for from by with
    how what which who whom whose where why is are was were do does did can will would
    find calculate compute determine solve suppose let given""".split()


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection.

    Matching uses windows of ``window`` tokens. A leak must cover ``min_tokens`` tokens of the item, or the whole
    item if it is shorter. A window is boilerplate if it occurs in more than ``shared_by`` items. The remaining
    windows are broadcast if there are at most ``broadcast_windows`` of them, and shuffled otherwise.
    """

    window: int = 8
    min_tokens: int = 13
    shared_by: int = 8
    broadcast_windows: int = 1_000_000


def _template_codes(names_are_slots: bool = True) -> str:
    """Return SQL that builds a template from ``hashes`` and ``kinds``: the kind for slots, otherwise the hash."""
    is_slot = f"kind > {_PLAIN}" + ("" if names_are_slots else f" AND kind < {_NAME}")
    return f"zip_with(hashes, kinds, (hash, kind) -> if({is_slot}, kind, hash))"


def _multiword_token_pattern() -> str:
    """Return a token regex that matches a multiword value, such as Mary Jane or twenty-five, as one token."""
    word_end = r"(?![\p{L}\p{M}])"
    number = f"(?i:{'|'.join(NUMBER_WORDS)}){word_end}"
    non_names = "|".join(
        word for word in (*NUMBER_WORDS, *UNITS, *SENTENCE_OPENERS) if word.isalpha()
    )
    capitalized = r"\p{Lu}\p{M}*+\p{Ll}[\p{L}\p{M}]*+"
    name = f"(?!(?i:{non_names}){word_end}){capitalized}"
    multiword_name = rf"(?={capitalized} \p{{Lu}}){name}(?: {name})++"
    next_number = f" (?:(?<=(?i:hundred|thousand) )and )?{number}"
    return f"{multiword_name}|{_NUMERAL_PATTERN}(?:[/:]{_NUMERAL_PATTERN}|{next_number})++|{number}(?:{next_number})++|{_TOKEN_PATTERN}"


def _token_features(tokens: str, first_word: str = "word") -> str:
    """Return SQL for a struct of the tokens' lowercase ``words``, ``hashes``, ``kinds`` and template ``codes``.

    ``outline`` is ``kinds`` cast to a string, which is much faster to search for a pattern than the array.
    """
    is_name = f"token <> word AND token <> upper(token) AND NOT {is_in('word', SENTENCE_OPENERS)}"
    kind = case_when(
        [
            ("word < ':' AND word >= '0'", _NUMBER),
            (
                is_in(first_word, [*NUMBER_WORDS, *UNITS]),
                f"if({is_in('word', UNITS)}, {_UNIT}, {_NUMBER})",
            ),
            (is_name, _NAME),
        ],
        otherwise=_PLAIN,
    )
    return let(
        struct(
            words="words",
            hashes="hashes",
            kinds="kinds",
            codes=_template_codes(),
            outline="string(kinds)",
        ),
        tokens=tokens,
        words="transform(tokens, token -> lower(token))",
        hashes="transform(words, word -> xxhash64(word))",
        kinds=f"zip_with(tokens, words, (token, word) -> {kind})",
    )


def _build_templates(texts: DataFrame, *kept: str) -> DataFrame:
    """Tokenize each ``text`` into the ``_token_features`` columns, passing the ``kept`` columns through.

    Adjacent names or numbers may be one value or several, so a text that contains them gets a row for each
    tokenization, with ``joined`` true and false. Any other text is tokenized only once, and ``joined`` is null.
    """
    has_adjacent_numbers, has_adjacent_names = (
        f"contains(plain.outline, '{kind}, {kind}')" for kind in (_NUMBER, _NAME)
    )
    multiword_tokens = f"regexp_extract_all(regexp_replace(text, {_IRREGULAR_SPACING_PATTERN}, ' '), {literal(_multiword_token_pattern())}, 0)"
    multiword_struct = struct(
        joined="true",
        read=_token_features("runs", first_word="substring_index(word, ' ', 1)"),
    )
    both_structs = f"{struct(joined='false', read='plain')}, {multiword_struct}"
    plain_struct = struct(joined="boolean(NULL)", read="plain")
    tokenizations = let(
        f"if(array_size(runs) < size(plain.words), array({both_structs}), array({plain_struct}))",
        plain=_token_features(
            f"regexp_extract_all(coalesce(text, ''), {literal(_TOKEN_PATTERN)}, 0)"
        ),
        runs=f"if({has_adjacent_numbers} OR {has_adjacent_names} AND text RLIKE {_CONSECUTIVE_CAPITALIZED_PATTERN}, {multiword_tokens}, NULL)",
    )
    return project(
        project(texts, *kept, f"inline({tokenizations})"), *kept, "joined", "read.*"
    )


def _windows(templates: DataFrame) -> DataFrame:
    """Explode templates into one row per window of ``width`` tokens, with its 1-based start position in ``at``.

    A window containing only slots would match any numeric table. It is emitted again with each word adjacent to
    its run of slots as an ``anchor``, and its ``template_key`` then includes that word and its relative position.
    """
    anchor_structs = ", ".join(
        struct(low="low", high="high", anchor=anchor)
        for anchor in ("low - 1", "high + 1")
    )
    slot_runs = let(
        "filter(stretches, s -> s.high - s.low + 1 >= width AND s.anchor >= 1 AND s.anchor <= size(codes))",
        slots=f"filter(sequence(1, size(codes)), p -> codes[p - 1] > {_PLAIN} AND codes[p - 1] <= {_NAME})",
        lows="filter(slots, (p, nth) -> NOT (get(slots, nth - 1) <=> p - 1))",
        highs="filter(slots, (p, nth) -> NOT (get(slots, nth + 1) <=> p + 1))",
        stretches=f"flatten(zip_with(lows, highs, (low, high) -> array({anchor_structs})))",
    )
    has_slot_run = f"outline RLIKE concat('[^{_PLAIN}]{{', 3 * width, '}}')"
    full_span = struct(low="1", high="size(codes)", anchor="int(NULL)")
    spans = (
        f"inline(concat(array({full_span}), if({has_slot_run}, {slot_runs}, array())))"
    )
    with_spans = project(templates.filter("size(codes) >= width"), "*", spans)
    return add_columns(
        add_columns(with_spans, at="explode(sequence(low, high - width + 1))"),
        template_key="xxhash64(slice(codes, at, width), get(codes, anchor - 1), anchor - at)",
    )


def _build_document_windows(documents: DataFrame, widths: list[int]) -> DataFrame:
    """Return each window's words and context, keyed by its template hash and, if it has slots, its verbatim hash."""
    templates = add_columns(
        _build_templates(documents, *DOC_KEY_COLUMNS),
        width=f"explode(cast(array({literal_list(widths)}) AS array<int>))",
    )
    windows = add_columns(
        _windows(templates), verbatim_key="xxhash64(slice(hashes, at, width))"
    )
    join_keys = "if(template_key = verbatim_key, array(template_key), array(template_key, verbatim_key))"
    context_offset = "greatest(at - 1 - 2 * width, 0)"
    words, kinds = (
        f"slice({column}, {context_offset} + 1, 5 * width)"
        for column in ("words", "kinds")
    )
    context = struct(skipped=context_offset, words=words, kinds=kinds)
    windows = add_columns(windows, key=f"explode({join_keys})")
    return project(
        windows,
        *DOC_KEY_COLUMNS,
        "joined",
        "at",
        "key",
        found="slice(words, at, width)",
        around=context,
    )


def _full_template_key(words: str, codes: str) -> str:
    """Return SQL that hashes a template together with the equality pattern of its slot values."""
    slot_values = f"array_compact(zip_with({words}, {codes}, (word, code) -> if({_IS_SLOT}, word, NULL)))"
    return let(
        f"xxhash64({codes}, transform(slots, word -> array_position(slots, word)))",
        slots=slot_values,
    )


def _build_item_windows(items: DataFrame) -> DataFrame:
    """Return the windows of each item variant (``form``), with the number of items per ``key`` in ``sharers``.

    The variants are the full template, the template without name slots (for text where capitalization does not
    identify names), and the verbatim words.
    """
    variants = add_columns(
        items,
        form=f"explode(array_distinct(array(codes, {_template_codes(names_are_slots=False)}, hashes)))",
    )
    variants = add_pushdown_barrier(
        add_or_replace_columns(
            variants, codes="form", form=_full_template_key("words", "form")
        ),
        "form",
    )
    windows = _windows(variants).filter(
        f"anchor IS NOT NULL OR NOT forall(slice(codes, at, width), code -> {_IS_SLOT})"
    )
    windows = project(
        windows,
        *("item", "item_id", "reading", "form"),
        length="size(codes)",
        item_joined="joined",
        item_at="at",
        key="template_key",
    )
    return lookup(
        windows, aggregate(windows, ["key"], sharers="count(DISTINCT item)"), ["key"]
    )


def _aligned_token_pair(place: str, shift: str, word: str) -> str:
    """Return SQL for a struct that pairs an item token with the aligned document word, using 0-based positions."""
    return struct(
        at=place,
        spot=f"{place} + {shift}",
        kind=f"kinds[{place}]",
        was=f"words[{place}]",
        now=word,
    )


def _has_consistent_slots(pairs: str) -> str:
    mapping_count, item_value_count, doc_value_count = (
        f"size(array_distinct(transform(slots, pair -> {value})))"
        for value in ("concat(pair.was, '=', pair.now)", "pair.was", "pair.now")
    )
    return let(
        f"{mapping_count} = least({item_value_count}, {doc_value_count})",
        slots=f"filter({pairs}, pair -> pair.kind <> {_PLAIN})",
    )


def _short_edge_matches(around: str, edge: str, step: int, window: int) -> str:
    """Return SQL for segments shorter than a window that complete an item past one edge of an alignment.

    To avoid false positives, a segment must reach the item's boundary and be shifted by at most its own length.
    """
    doc_word, doc_kind = (
        f"get({around}.{column}, p + shift + drift - {around}.skipped)"
        for column in ("words", "kinds")
    )
    token_matches = (
        f"{doc_word} <=> words[p] OR (kinds[p] <> {_PLAIN} AND {doc_kind} <=> kinds[p])"
    )
    pairs = (
        f"transform(places, p -> {_aligned_token_pair('p', 'shift + drift', doc_word)})"
    )
    is_match = f"size(places) >= greatest(abs(drift), 1) AND size(places) < {window} AND forall(places, p -> {token_matches})"
    segment = let(
        f"if({is_match}, array({struct(shift='shift + drift', changed='false', pairs=pairs)}), array())",
        places=f"filter(rest, p -> (p + drift - edge) * {step} > 0)",
    )
    return let(
        f"flatten(transform(sequence({1 - window}, {window - 1}), drift -> {segment}))",
        edge=edge,
        rest=f"filter(sequence(edge + {step}, edge + {2 * window * step}), p -> p >= 0 AND p < size(words))",
    )


def _parts(alignments: DataFrame, rules: LeakRules) -> DataFrame:
    """Compute each alignment's matched segments (``parts``), including short edge matches.

    They are computed twice: once from all windows, and once from ``verbatim`` windows only.
    """
    coverage = let(
        f"array({struct(verbatim='false', changed='changed', pairs='accepted')}, "
        f"{struct(verbatim='true', changed='false', pairs='same')})",
        windows=f"transform(hits, hit -> transform(hit.found, (w, k) -> {_aligned_token_pair('hit.item_at + k - 1', 'shift', 'w')}))",
        covered="array_distinct(flatten(windows))",
        same="array_distinct(flatten(filter(windows, pairs -> forall(pairs, pair -> pair.was = pair.now))))",
        accepted=f"if({_has_consistent_slots('covered')}, covered, same)",
        changed="exists(covered, pair -> pair.was <> pair.now)",
    )
    with_coverage = project(alignments, "*", f"inline({coverage})").filter(
        "size(pairs) > 0"
    )
    prefix_matches = _short_edge_matches(
        "head", "array_min(pairs.at)", -1, rules.window
    )
    suffix_matches = _short_edge_matches("tail", "array_max(pairs.at)", 1, rules.window)
    return add_columns(
        with_coverage,
        item_tokens="size(words)",
        item_wording=f"size(filter(kinds, kind -> kind = {_PLAIN}))",
        parts=f"concat(array(struct(shift, changed, pairs)), {prefix_matches}, {suffix_matches})",
    )


def _filter_leaks(alignments: DataFrame, rules: LeakRules) -> DataFrame:
    """Chain the alignments' segments and return the chains that meet the leak thresholds.

    Each alignment must have its ``hits`` and the item's ``words`` and ``kinds``. A segment is merged with later
    segments whose shift is within the item's length and whose slot values are consistent with it. No item or
    document token is counted twice.
    """
    group_keys = [
        *DOC_KEY_COLUMNS,
        "item",
        "item_id",
        "item_tokens",
        "item_wording",
        "joined",
        "verbatim",
    ]
    sorted_segments = "array_sort(flatten(collect_list(parts)))"
    is_covered = "array_contains(ats, pair.at) OR array_contains(spots, pair.spot)"
    extended_chain = let(
        f"if({_has_consistent_slots('merged')}, merged, chain)",
        ats="chain.at",
        spots="chain.spot",
        merged=f"concat(chain, filter(other.pairs, pair -> NOT ({is_covered})))",
    )
    # The slice can be bounded: a shift has one alignment, plus at most two edge matches per alignment within a window.
    later_segments = f"slice(parts, nth + 2, if(size(part.pairs) < item_tokens, (item_tokens + 1) * {4 * rules.window}, 0))"
    should_extend = (
        "size(chain) < item_tokens AND other.shift - part.shift <= item_tokens"
    )
    chain_metrics = let(
        struct(
            tokens="size(pairs)",
            wording=f"size(filter(pairs, pair -> pair.was = pair.now AND pair.kind IN ({_PLAIN}, {_NAME})))",
            is_copy="is_copy",
            changed="part.changed OR NOT is_copy",
        ),
        pairs=f"aggregate({later_segments}, part.pairs, (chain, other) -> if({should_extend}, {extended_chain}, chain))",
        is_copy="forall(pairs, pair -> pair.was = pair.now)",
    )
    grouped = aggregate(_parts(alignments, rules), group_keys, parts=sorted_segments)
    scored = project(
        grouped,
        *group_keys,
        f"inline(transform(parts, (part, nth) -> {chain_metrics}))",
    )
    has_word_overlap = f"is_copy OR wording >= least(item_wording, {rules.window // 2})"
    return scored.filter(
        f"tokens >= least(item_tokens, {rules.min_tokens}) AND ({has_word_overlap})"
    )


def _align_windows(windows: DataFrame, index: DataFrame, rules: LeakRules) -> DataFrame:
    """Join document windows to a materialized index of item windows, and group the hits by alignment."""
    index_size = index.count()
    if index_size <= rules.broadcast_windows:
        hits = windows.join(F.broadcast(index), "key")
    else:
        hits = lookup(
            apply_bloom_filter(windows, index.select("key"), index_size),
            index,
            ["key"],
            "inner",
        )
    hits = add_columns(
        hits.filter("coalesce(joined = item_joined, true)"), shift="at - item_at"
    )
    return aggregate(
        add_or_replace_columns(hits, joined="coalesce(joined, item_joined, false)"),
        [*DOC_KEY_COLUMNS, "reading", "length", "joined", "shift"],
        hits="collect_set(struct(item_at, found))",
        head="min_by(around, at)",
        tail="max_by(around, at)",
    )


def _partial_leaks(
    alignments: DataFrame, items: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return the longest leak's length (``tokens``) per document and item, and whether slot values ``changed``."""
    # Multiword tokenization can merge an adjacent name into an exact copy, so the plain tokenization wins ties.
    by_item = aggregate(
        _filter_leaks(
            lookup(alignments, items.drop("joined"), ["reading"], "inner"), rules
        ),
        [*DOC_KEY_COLUMNS, "item", "item_id"],
        longest="max(tokens)",
        differs="if(max(if(joined, 0, tokens)) = max(tokens), bool_or(changed AND NOT joined), bool_or(changed))",
    )
    return project(
        by_item,
        *DOC_KEY_COLUMNS,
        items="array_compact(array(item_id))",
        tokens="longest",
        changed="differs",
    )


def _find_full_item_leaks(
    rows: DataFrame, spots: DataFrame, variants: DataFrame
) -> DataFrame:
    """Match the ``length`` tokens at each candidate's ``shift`` in ``spots`` against the deduplicated item variants.

    An exact copy is attributed only to its own item, not to items that differ from it only in their slot values.
    """
    texts = apply_bloom_filter(
        project(rows, *DOC_KEY_COLUMNS, "text"), project(spots, *DOC_KEY_COLUMNS)
    )
    spots = aggregate(
        spots, DOC_KEY_COLUMNS, spots="collect_set(struct(shift, length))"
    )
    tokenized = project(
        _build_templates(
            join_on_doc_key(texts, spots, "inner"), *DOC_KEY_COLUMNS, "spots"
        ),
        "* EXCEPT (spots)",
        "inline(spots)",
    )
    words, codes, hashes = (
        f"slice({column}, shift + 1, length)" for column in ("words", "codes", "hashes")
    )
    hashed = project(
        tokenized,
        *DOC_KEY_COLUMNS,
        "joined",
        "shift",
        exact=_full_template_key(words, hashes),
        varied=_full_template_key(words, codes),
    )
    items_by_variant = aggregate(
        variants,
        ["form"],
        items="sort_array(collect_set(item_id))",
        tokens="max(length)",
    )
    matches = lookup(
        add_columns(hashed, form="explode(array(exact, varied))"),
        items_by_variant,
        ["form"],
        "inner",
    )
    best_matches = aggregate(
        matches,
        [*DOC_KEY_COLUMNS, "joined", "shift", "tokens"],
        best="min(struct(form <> exact AS changed, items))",
    )
    return project(best_matches, *DOC_KEY_COLUMNS, "tokens", "best.*")


def find_benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Flag documents whose ``text`` contains an item from ``benchmark`` (``item_id``, ``text``).

    Case, whitespace and punctuation are ignored. A name is a mixed-case word. Slots are consistent if the
    item's values map one-to-one to the document's, as when Ana becomes Ben throughout. Otherwise, only
    verbatim window matches count. The same applies to a numeric sequence that shares neither half a window
    of the item's other words nor all of them. An item shorter than a window must match in full, and an
    item consisting only of slots must match verbatim.

    A slot value may span any number of words, and segments separated by inserted or deleted words are merged.
    Each segment must be at least one window long, unless it begins or ends the item next to a segment that is.

    Boilerplate shared by many items, such as an instruction line, is not a leak by itself and counts only in a
    full-item match. If items differ only in their slot values, a copy with new values is attributed to all of them.

    Adds ``contaminated``, the sorted ``item_ids`` found, the ``matched_tokens`` of the longest leak, and
    ``reparameterised``: whether any leak has different slot values from its item.

    Null, empty and tokenless texts match nothing on either side, and long texts are never truncated.
    Rows may have null or duplicate ids, and duplicate rows get the same result. An item with a null id
    flags a document but is not listed. An empty benchmark flags nothing, and empty input returns no rows.
    Other columns are passed through unless their name collides with a result column.
    """
    table = PassthroughTable(documents, "doc_id", "text")
    rows = keyed(table.rows)
    with ScratchDirectory(documents.sparkSession) as scratch:
        items = project(
            benchmark, "item_id", "text", item="xxhash64(item_id, text)"
        ).distinct()
        items = add_columns(
            _build_templates(items, "item", "item_id"),
            width=f"least(size(words), {rules.window})",
        )
        items = scratch.store(
            add_columns(items.filter("width > 0"), reading="xxhash64(item, joined)")
        )
        widths = [width for (width,) in project(items, "width").distinct().collect()]

        windows = scratch.store(_build_item_windows(items))
        boilerplate_items = project(
            windows.filter(f"sharers > {rules.shared_by}"), "item"
        ).distinct()
        boilerplate_item_windows = lookup(
            windows, boilerplate_items, ["item"], "left_semi"
        )
        rarest_windows = scratch.store(
            first_per_key(
                boilerplate_item_windows,
                ["reading", "form"],
                ["sharers", "key", "item_at"],
            )
        )
        index_columns = ("key", "item_at", "item_joined")
        index = union(
            [
                project(
                    windows.filter(f"sharers <= {rules.shared_by}"),
                    *index_columns,
                    "reading",
                ),
                project(rarest_windows, *index_columns, "length"),
            ]
        )
        alignments = scratch.store(
            _align_windows(
                _build_document_windows(rows, widths),
                scratch.store(index.distinct()),
                rules,
            )
        )

        leak_dfs = [_partial_leaks(alignments, items, rules)]
        if not rarest_windows.isEmpty():
            leak_dfs.append(
                _find_full_item_leaks(
                    rows, alignments.filter("length > 0 AND shift >= 0"), rarest_windows
                )
            )
        leaks = aggregate(
            union(leak_dfs),
            DOC_KEY_COLUMNS,
            items="sort_array(array_distinct(flatten(collect_set(items))))",
            tokens="max(tokens)",
            changed="bool_or(changed)",
        )
        leaks = materialize_parquet(leaks)
    return table.result(
        join_on_doc_key(rows, leaks),
        contaminated="tokens IS NOT NULL",
        item_ids="coalesce(items, array())",
        matched_tokens="coalesce(tokens, 0L)",
        reparameterised="coalesce(changed, false)",
    )
