"""Deduplicate lines across a corpus with an exact set-similarity join, removing any line similar to an earlier one.

Uses the prefix, length and positional filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008), and the bitmap filter from Sandes et al. (2017). None of them produces false negatives.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.llm.corpus import (
    bind,
    pack_columns,
    document_key,
    split_on_whitespace,
    words,
)
from quayhouse.llm.steps import with_increasing_ids, workspace
from quayhouse.operators.joins import join_group_aggregate, union_all
from quayhouse.operators.picking import first_per_group, top_n_per_group
from quayhouse.scratch import (
    CountedFrame,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Words are counted in at most 2 ** RARITY_BITS hash slots. The resulting token order affects speed, not correctness.
RARITY_BITS = 21

# A frequency level is 3 * log2(count). Words this many levels (about 1000x) below the top get a separate bitmap.
RARE_LEVELS = 30

# Minimum size of a cluster (the `crowd` column): lines that share the two tokens at their prefix boundary.
CROWD = 4

# Number of leaders per cluster: its earliest lines, which all other members are compared with first.
LEADERS = 32

# Leaders are preselected in this many salted partitions per cluster, to limit the rows ranked by a single task.
CLUSTER_PARTITIONS = 256

# The join runs in this many sequential passes, each over a subset of the tokens, to reduce peak disk usage.
JOIN_PASSES = 2

_LINES = r"split(text, '\n')"
_FINGERPRINT_COLUMNS = ("high_print", "low_print")
_HAMMING_DISTANCE = (
    "bit_count(a.rare_bits ^ b.rare_bits) + bit_count(a.common_bits ^ b.common_bits)"
)


@dataclass(frozen=True)
class _JaccardThreshold:
    """SQL expressions for a Jaccard threshold of `above` / `below`, using integer arithmetic so ties are exact."""

    above: int
    below: int

    def prefix(self, size: str) -> str:
        """Return SQL for the prefix length: how many of a set's rarest tokens ensure overlap with any similar set."""
        return f"int({size} * {self.below - self.above}L div {self.below} + 1)"

    def short_prefix(self, size: str) -> str:
        """Return SQL for the shorter prefix length that suffices when the other set is at least as large."""
        return f"int({size} * {self.below - self.above}L div {self.below + self.above} + 1)"

    def reached_with(self, overlap: str) -> str:
        """Return a predicate for whether sets `a` and `b` meet the threshold given `overlap` shared tokens."""
        return f"({overlap}) * {self.above + self.below}L >= (bigint(a.size) + b.size) * {self.above}"

    def plausible(self) -> str:
        """Return a predicate for the length and bitmap filters. Each differing bit implies an unshared token."""
        bitmap_filter = self.reached_with(
            f"shiftright(a.size + b.size - ({_HAMMING_DISTANCE}), 1)"
        )
        return f"{self.reached_with('least(a.size, b.size)')} AND {bitmap_filter}"

    def verified(self) -> str:
        """Return a predicate for whether lines `a` and `b` meet the threshold on their exact word sets."""
        intersection_size = "size(array_intersect(these, those))"
        union_size = "size(array_union(these, those))"
        is_similar = (
            f"{intersection_size} * {self.below}L >= {union_size} * {self.above}L"
        )
        return bind(is_similar, these=words("a.line"), those=words("b.line"))


@dataclass(frozen=True)
class _WordFrequencies:
    """Corpus word frequencies. `table` has a single row whose `levels` array holds the log frequency of each hash slot.

    `blank` is the token for the empty string between consecutive spaces. Tokens below `divide` are rare words.
    """

    table: DataFrame
    slots: int
    blank: int
    divide: int


def _has_word(line: str) -> str:
    return rf"trim(LEADING ' \t\u000B\u000C\r' FROM {line}) != ''"


def _hash_slot(word: str, slots: int) -> str:
    return f"hash({word}) & {slots - 1}"


def _token(word: str, slots: int) -> str:
    """Return SQL for a word's hash with its frequency level in the high byte, so the rarest tokens sort first."""
    return f"shiftleft(bigint(levels[{_hash_slot(word, slots)}]), 56) | shiftrightunsigned(xxhash64({word}), 8)"


def _count_words(lines: DataFrame, slots: int, work_dir: str) -> _WordFrequencies:
    occurrences = lines.selectExpr(
        f"explode({split_on_whitespace('line')}) AS word"
    ).where("word != ''")
    counts = occurrences.groupBy(F.expr(f"{_hash_slot('word', slots)} AS slot")).count()
    counts = (
        lines.sparkSession.range(slots)
        .selectExpr("int(id) AS slot")
        .join(counts, "slot", "left")
    )
    packed = "int(slot * 128 + least(127, 3 * log2(1 + coalesce(count, 0))))"
    levels = counts.selectExpr(
        f"transform(sort_array(collect_list({packed})), it -> tinyint(it % 128)) AS levels"
    )
    blank_token = _token("''", slots)
    table, metrics = materialize_with_metrics(
        levels,
        "rarity",
        work_dir,
        blank=f"max({blank_token})",
        top="max(array_max(levels))",
    )
    # Parquet reads array elements back as nullable, and Spark only uses its primitive sort on non-nullable ones.
    table = table.selectExpr("transform(levels, it -> coalesce(it, 0Y)) AS levels")
    return _WordFrequencies(
        table, slots, metrics["blank"], (metrics["top"] - RARE_LEVELS) << 56
    )


def _bitmap(tokens: str) -> str:
    """Return SQL for a 64-bit XOR bitmap in which each token flips one bit."""
    masks = ", ".join(f"shiftleft(1L, {bit})" for bit in range(64))
    return (
        f"aggregate({tokens}, 0L, (bits, token) -> bits ^ array({masks})[token & 63])"
    )


def _sketch_lines(
    lines: DataFrame, frequencies: _WordFrequencies, jaccard: _JaccardThreshold
) -> DataFrame:
    """Return each line's location, its 128-bit fingerprint and the word-set sketch used by the filters.

    Spark interprets lambdas, so each word goes through only two: one for its token and one for the bitmap. The
    rare-token cutoff is sorted with the tokens as a sentinel, so its position marks the end of the rare ones.
    """
    # The table is referenced only once, so the optimizer inlines it instead of copying it into every row.
    tokens = bind(
        f"transform({split_on_whitespace('line')}, word -> {_token('word', frequencies.slots)})",
        levels="rarity",
    )
    tokenized = lines.withColumn(
        "rarity", F.coalesce(frequencies.table.scalar(), F.array())
    ).selectExpr(
        *(
            "doc_key",
            "line_no",
            "xxhash64(line) AS high_print",
            "xxhash64(1, line) AS low_print",
        ),
        f"sort_array(array_remove(array_distinct({tokens}), {frequencies.blank}L) || array({frequencies.divide}L)) AS divided",
    )
    with_rare_count = tokenized.selectExpr(
        "*",
        f"array_remove(divided, {frequencies.divide}L) AS tokens",
        f"int(array_position(divided, {frequencies.divide}L)) - 1 AS n_rare",
    )
    prefix_length = jaccard.prefix("size(tokens)")
    return with_rare_count.selectExpr(
        *("doc_key", "line_no", *_FINGERPRINT_COLUMNS, "size(tokens) AS size"),
        f"{_bitmap('slice(tokens, 1, n_rare)')} AS rare_bits",
        f"{_bitmap('slice(tokens, n_rare + 1, size(tokens))')} AS common_bits",
        f"transform(slice(tokens, 1, {prefix_length}), token -> token & {2**40 - 1}) AS prefix",
        f"xxhash64(slice(tokens, {prefix_length}, 2)) AS crowd",
    )


def _with_line_text(lines: CountedFrame, texts: DataFrame, work_dir: str) -> DataFrame:
    """Look up each line's text in its source document and add it as the `line` column."""
    line_struct = F.struct(*lines.rows.drop("doc_key").columns)
    lines_by_doc = lines.rows.groupBy("doc_key").agg(
        F.collect_list(line_struct).alias("wanted")
    )
    lookup_expr = bind(
        "transform(wanted, it -> struct(it, lines[it.line_no] AS line))", lines=_LINES
    )
    line_texts = texts.join(lines.few(lines_by_doc), "doc_key").selectExpr(
        f"inline({lookup_expr}) AS (it, line)"
    )
    return materialize(
        first_per_group(line_texts.select("it.*", "line"), ["line_id"], ["line_no"]),
        "line-texts",
        work_dir,
    )


def _match_cluster_leaders(
    lines: DataFrame, texts: DataFrame, jaccard: _JaccardThreshold, work_dir: str
) -> DataFrame:
    """Return the `line_id` of each line that matches an earlier leader of its cluster.

    This resolves large groups of near duplicates in linear time, because a semi join stops at the first match.
    Unmatched lines still go through the full similarity join.
    """
    clusters = lines.groupBy("crowd").count().where(f"count >= {CROWD}").drop("count")
    clusters = materialize_with_count(clusters, "crowds", work_dir)
    members = materialize_with_count(
        join_group_aggregate(
            lines.drop("prefix"), clusters.few(clusters.rows), ["crowd"]
        ),
        "members",
        work_dir,
    )
    members = _with_line_text(members, texts, work_dir)
    local_leaders = top_n_per_group(
        members,
        ["crowd", f"pmod(xxhash64(line_id), {CLUSTER_PARTITIONS})"],
        ["line_id"],
        LEADERS,
        "rank",
    )
    leaders = top_n_per_group(
        local_leaders.drop("rank"), ["crowd"], ["line_id"], LEADERS, "rank"
    )
    join_condition = f"a.crowd <=> b.crowd AND a.line_id > b.line_id AND {jaccard.plausible()} AND {jaccard.verified()}"
    return (
        members.alias("a")
        .join(leaders.alias("b"), F.expr(join_condition), "left_semi")
        .select("line_id")
    )


def _candidates(
    lines: DataFrame, settled: CountedFrame, jaccard: _JaccardThreshold, part: int
) -> DataFrame:
    """Return the (`later`, `earlier`) pairs that share a prefix token in join pass `part` and satisfy all filters.

    `settled` holds the known duplicates. Only unresolved lines probe the index, looking for smaller unresolved lines
    (indexed by their short prefix) and earlier known duplicates. Two known duplicates are never compared.
    """

    def build_postings(
        df: DataFrame, prefix_length: str, *extra_columns: str
    ) -> DataFrame:
        tokens = f"posexplode(slice(prefix, 1, {prefix_length})) AS (position, token)"
        columns = ("line_id", "size", "rare_bits", "common_bits", *extra_columns)
        return df.selectExpr(*columns, tokens).where(f"token % {JOIN_PASSES} = {part}")

    probes = build_postings(
        lines.join(settled.few(settled.rows), "line_id", "left_anti"), "size(prefix)"
    )
    flagged_lines = lines.join(
        settled.few(settled.rows.withColumn("settled", F.lit(True))), "line_id", "left"
    )
    index_prefix_length = f"if(settled, size(prefix), {jaccard.short_prefix('size')})"
    index = build_postings(
        flagged_lines.fillna({"settled": False}), index_prefix_length, "settled"
    )
    positional_filter = jaccard.reached_with(
        "least(a.size - a.position, b.size - b.position)"
    )
    order_filter = (
        "if(b.settled OR a.size = b.size, b.line_id < a.line_id, b.size < a.size)"
    )
    join_condition = f"a.token = b.token AND {positional_filter} AND {jaccard.plausible()} AND {order_filter}"
    pairs = probes.alias("a").join(
        index.hint("merge").alias("b"), F.expr(join_condition)
    )
    return pairs.selectExpr(
        "greatest(a.line_id, b.line_id) AS later",
        "least(a.line_id, b.line_id) AS earlier",
        f"{_HAMMING_DISTANCE} AS bits",
    )


def _match_by_similarity_join(
    lines: DataFrame,
    settled: CountedFrame,
    texts: DataFrame,
    jaccard: _JaccardThreshold,
    work_dir: str,
) -> DataFrame:
    """Return the `line_id` of each line that matches an earlier line and is not already in `settled`.

    One match is enough, so a line's remaining candidates are verified only if its best candidate fails.
    """
    pairs_by_pass = [
        materialize(_candidates(lines, settled, jaccard, part), "pairs", work_dir)
        for part in range(JOIN_PASSES)
    ]
    pairs = union_all(pairs_by_pass)
    candidate_ids = pairs.selectExpr(
        "explode(array(later, earlier)) AS line_id"
    ).distinct()
    locations = lines.select("line_id", "doc_key", "line_no").join(
        candidate_ids, "line_id"
    )
    line_texts = _with_line_text(
        materialize_with_count(locations, "involved", work_dir), texts, work_dir
    )

    def verify_pairs(candidate_pairs: DataFrame) -> DataFrame:
        joined = candidate_pairs.join(
            line_texts.alias("b"), F.expr("earlier = b.line_id")
        )
        joined = joined.join(line_texts.alias("a"), F.expr("later = a.line_id"))
        return joined.where(jaccard.verified()).select("later")

    best_pairs = pairs.groupBy("later").agg(F.expr("min_by(earlier, bits) AS earlier"))
    matched = materialize(verify_pairs(best_pairs), "matched", work_dir)
    return (
        matched.union(
            verify_pairs(pairs.join(matched, "later", "left_anti").distinct())
        )
        .toDF("line_id")
        .distinct()
    )


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, carry: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least `threshold` with any earlier line.

    Lines are split on `\\n` and ordered by document, then by line number. The earlier line may be in the same
    document and may itself be removed. Words are compared without normalization. Exact duplicates are reduced to
    their first occurrence before pairs are generated, so heavily repeated lines do not inflate the join.

    Returns one row per input row: the `carried` struct of the `carry` columns, the remaining `text`, `n_lines`
    (lines with at least one word), `n_removed` and `removed_lines` (zero-based line numbers).

    Null texts, empty texts and blank lines are left unchanged. Long lines are never truncated. The threshold is
    inclusive. Null ids sort last; rows with the same id and text count as one document and get the same result.
    Other columns may have any name. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    jaccard = _JaccardThreshold(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    texts = docs.select(document_key(), "text")
    slots = 2 ** min(RARITY_BITS, docs.count().bit_length() + 4)
    with workspace(docs.sparkSession) as work_dir:
        nonblank_lines = texts.selectExpr(
            "doc_key", f"posexplode({_LINES}) AS (line_no, line)"
        ).where(_has_word("line"))
        sketches = _sketch_lines(
            nonblank_lines, _count_words(nonblank_lines, slots, work_dir), jaccard
        )
        unique_lines = first_per_group(
            sketches, _FINGERPRINT_COLUMNS, ["doc_key", "line_no"]
        ).drop(*_FINGERPRINT_COLUMNS)
        # Sort by the key's individual fields: Spark sorts on a leading numeric column much faster than on a struct.
        sort_keys = [F.asc_nulls_last("doc_key.doc_id"), "doc_key.digest", "line_no"]
        lines = with_increasing_ids(unique_lines, sort_keys, "line_id", work_dir).rows
        leader_matches = materialize_with_count(
            _match_cluster_leaders(lines, texts, jaccard, work_dir), "settled", work_dir
        )
        duplicates = leader_matches.rows.union(
            _match_by_similarity_join(lines, leader_matches, texts, jaccard, work_dir)
        )
        duplicates = materialize_with_count(duplicates, "all-matched", work_dir)
        retained_lines = lines.join(
            duplicates.few(duplicates.rows), "line_id", "left_anti"
        ).groupBy("doc_key")
        retained_lines = materialize(
            retained_lines.agg(F.expr("collect_list(line_no) AS staying")),
            "staying-lines",
        )

    result_expr = bind(
        r"""struct(array_join(transform(array_except(numbers, removed), n -> lines[n]), '\n') AS text,
                   bigint(coalesce(array_size(worded), 0)) AS n_lines,
                   bigint(coalesce(array_size(removed), 0)) AS n_removed,
                   coalesce(removed, array()) AS removed_lines)""",
        lines=_LINES,
        numbers="transform(lines, (line, n) -> n)",
        worded=f"filter(numbers, n -> {_has_word('lines[n]')})",
        removed="array_except(worded, coalesce(staying, array()))",
    )
    keyed_docs = docs.select(document_key(), pack_columns(carry, "carried"), "text")
    return keyed_docs.join(retained_lines, "doc_key", "left").selectExpr(
        "carried", f"inline(array({result_expr}))"
    )


def remove_duplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return `docs` with `text` deduplicated by `dedup_lines` and `n_chars`, if present, recomputed.

    Documents that lose all their words are dropped.
    """
    other_columns = tuple(column for column in docs.columns if column != "text")
    deduplicated = dedup_lines(docs, threshold, other_columns).where(
        "n_removed = 0 OR n_removed < n_lines"
    )
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return deduplicated.select(
        *(
            updated_columns.get(column, F.col("carried")[column]).alias(column)
            for column in docs.columns
        )
    )
