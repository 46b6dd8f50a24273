"""Unsupervised record linkage of directory people to target accounts (Fellegi and Sunter, 1969).

The model needs the number of person-account pairs with each exact agreement pattern. These counts
are computed without generating the pairs: those that agree on at least a given set of fields are
counted by grouping both sides on those fields and multiplying group sizes, and the exact counts
follow by inclusion-exclusion. The model is therefore fitted to *all* pairs, without blocking or
sampling, and a skewed value, such as a name shared by a third of all rows, adds no extra cost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product, starmap

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat_ws,
    count_distinct,
    explode,
    expr,
    get,
    least,
    lit,
    nullif,
    posexplode_outer,
    size,
    when,
    xxhash64,
)

from rolemirror.functions.text import loosened, normalize_letters
from rolemirror.operators.joins import inner_join
from rolemirror.operators.rows import keep_first, keep_last
from rolemirror.runtime.workspace import materialize

FIELDS = ("email", "id", "first_name", "last_name")

# A set of fields is encoded as a bitmask. A pair's agreement pattern consists of two masks: the
# fields missing on either side, which are ignored, and the fields that agree.
_FIELD_BITS = {field: 1 << index for index, field in enumerate(FIELDS)}
_IDENTIFIER_MASK = _FIELD_BITS["email"] | _FIELD_BITS["id"]
_FIELD_MASKS = range(1 << len(FIELDS))
_PATTERNS = list(product(_FIELD_MASKS, _FIELD_MASKS))
_HAS_FIELD = np.array(
    [[bool(mask & bit) for bit in _FIELD_BITS.values()] for mask in _FIELD_MASKS]
)
_AGREES = np.array([_HAS_FIELD[agreeing] for _, agreeing in _PATTERNS])
_DIFFERS = np.array([~_HAS_FIELD[absent | agreeing] for absent, agreeing in _PATTERNS])

# Values are compared by a 128-bit hash, stored in two columns.
_KEY_COLUMNS = ("key_high", "key_low")
_MAX_ITERATIONS = 500

Pattern = tuple[int, int]


@dataclass(frozen=True)
class LinkageModel:
    """Per-field agreement rates among matches and non-matches (the m and u probabilities)."""

    match_share: float
    if_same: np.ndarray
    if_different: np.ndarray

    @classmethod
    def fit(cls, pair_counts: Mapping[Pattern, int]) -> LinkageModel:
        """Estimate the rates from the pair counts per pattern using expectation-maximization."""
        counts = np.array(
            [pair_counts.get(pattern, 0) for pattern in _PATTERNS], dtype=float
        )
        # Initialize by treating pairs that agree on most fields as matches.
        match_probs = (_AGREES.mean(axis=1) > 0.5).astype(float)
        for _ in range(_MAX_ITERATIONS):
            matches = counts * match_probs
            non_matches = counts * (1 - match_probs)
            model = cls(
                _smoothed_rate(matches.sum(), counts.sum()),
                _smoothed_rate(matches @ _AGREES, matches @ (_AGREES | _DIFFERS)),
                _smoothed_rate(
                    non_matches @ _AGREES, non_matches @ (_AGREES | _DIFFERS)
                ),
            )
            prev_probs = match_probs
            match_probs = np.array(list(model.chances().values()))
            if np.allclose(prev_probs, match_probs, rtol=0, atol=1e-9):
                break
        return model

    def odds(self) -> dict[Pattern, float]:
        """Return the posterior match odds for each agreement pattern."""

        def likelihood(rates: np.ndarray) -> np.ndarray:
            return (rates**_AGREES * (1 - rates) ** _DIFFERS).prod(axis=1)

        p_match = self.match_share * likelihood(self.if_same)
        p_non_match = (1 - self.match_share) * likelihood(self.if_different)
        return dict(zip(_PATTERNS, (p_match / p_non_match).tolist()))

    def chances(self) -> dict[Pattern, float]:
        """Return the match probability for each agreement pattern."""
        return {pattern: odds / (1 + odds) for pattern, odds in self.odds().items()}

    def weights(self) -> dict[str, dict[str, float]]:
        """Return each field's agreement and disagreement weights as log2 likelihood ratios."""
        return {
            field: {
                "agreement": float(np.log2(m_prob / u_prob)),
                "disagreement": float(np.log2((1 - m_prob) / (1 - u_prob))),
            }
            for field, m_prob, u_prob in zip(FIELDS, self.if_same, self.if_different)
        }


def link_records(
    directory: DataFrame, accounts: DataFrame
) -> tuple[DataFrame, LinkageModel]:
    """Link each account row to its most likely directory person, if their pairwise odds exceed 1.

    An account has at most one owner, so ``probability`` is normalized by the odds of all people who
    share a field with it. ``agreeing`` lists the link's matching fields, and ``rivals`` counts the
    other people who also match on them. Ties go to the first person in the directory;
    ``is_name_only_tie`` flags ties where only name fields match. Directory rows with the same user
    id, as after a rehire, count as one person. Returns the links and the fitted model.
    """
    person_fields = _normalize_fields(
        _people(directory), "firstname", "lastname", ["user_id", "hr_id"]
    )
    account_fields = _normalize_fields(
        accounts, "first_name", "last_name", ["employee_id"]
    )
    person_groups = (
        _keys(person_fields)
        .groupBy(*_KEY_COLUMNS, col("absent").alias("person_lacks"))
        .agg(
            F.count("*").alias("people"),
            count_distinct("human").alias("humans"),
            F.min("line_no").alias("directory_line_no"),
        )
    )
    # The hint keeps Spark from broadcasting a side based on its pre-explode size estimate.
    joined = inner_join(
        _keys(account_fields), person_groups.hint("merge"), _KEY_COLUMNS
    ).selectExpr(
        *("line_no", "absent | person_lacks AS absent", "agreeing"),
        *("people", "humans", "directory_line_no"),
    )
    blocks = materialize(joined, "meetings")
    model = LinkageModel.fit(
        _count_pairs_by_pattern(blocks, person_fields, account_fields)
    )

    candidates = _score_blocks(blocks, model).filter("odds > 1")
    best_matches = keep_last(
        candidates, ["line_no"], "odds", "agreeing", -col("directory_line_no")
    )
    person_ids = directory.selectExpr(
        "line_no AS directory_line_no", "hr_id", "user_id"
    )
    agreeing_fields = [
        expr(f"if(agreeing & {bit} > 0, '{field}', NULL)")
        for field, bit in _FIELD_BITS.items()
    ]
    links = inner_join(
        best_matches.join(accounts, "line_no"), person_ids, ["directory_line_no"]
    ).select(
        col("line_no").alias("account_line_no"),
        "username",
        *person_ids.columns,
        concat_ws(",", *agreeing_fields).alias("agreeing"),
        "probability",
        "rivals",
        expr(f"rivals > 0 AND agreeing & {_IDENTIFIER_MASK} = 0").alias(
            "is_name_only_tie"
        ),
    )
    return links, model


def _score_blocks(blocks: DataFrame, model: LinkageModel) -> DataFrame:
    """Add ``odds``, ``probability`` and ``rivals``. An account has at most a few hundred blocks.

    A person appears in one block for every subset of their agreeing fields. Each block contributes
    a part of their odds, computed by inclusion-exclusion so that the parts sum to the full odds.
    """

    def lookup_by_pattern(values: Iterable[float]) -> Column:
        lookup_array = expr(
            f"array({', '.join(f'{float(value)!r}D' for value in values)})"
        )
        return get(lookup_array, col("absent") * len(_FIELD_MASKS) + col("agreeing"))

    def odds_contribution(absent: int, agreeing: int) -> float:
        submasks = (mask for mask in _FIELD_MASKS[1:] if mask & agreeing == mask)
        return sum(
            (-1) ** (agreeing ^ submask).bit_count() * odds[absent, submask]
            for submask in submasks
        )

    odds = model.odds()
    account_window = Window.partitionBy("line_no")
    total_odds = F.sum(
        col("humans") * lookup_by_pattern(starmap(odds_contribution, _PATTERNS))
    ).over(account_window)
    return blocks.withColumn("odds", lookup_by_pattern(odds.values())).withColumns(
        {
            "probability": least(col("odds") / (1 + total_odds), lit(1.0)),
            "rivals": F.sum("humans").over(Window.partitionBy("line_no", "agreeing"))
            - 1,
        }
    )


def _smoothed_rate(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return a rate smoothed away from 0 and 1, so no single field can rule a pair in or out."""
    return (count + 0.5) / (total + 1)


def _people(directory: DataFrame) -> DataFrame:
    """Deduplicate on ``hr_id``, keeping the first row per id and all rows with a null id."""
    deduplicated = keep_first(
        directory.filter("hr_id IS NOT NULL"), ["hr_id"], "line_no"
    )
    return deduplicated.unionByName(directory.filter("hr_id IS NULL"))


def _normalize_fields(
    df: DataFrame, first_name_col: str, last_name_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Normalize ``FIELDS`` and add the ``absent`` mask, exploding multiple ids into rows."""
    known_ids = array_except(array(*map(loosened, id_cols)), lit(["", None]))
    normalized = df.select(
        "line_no",
        when(size(known_ids) > 0, xxhash64(get(known_ids, 0)))
        .otherwise(col("line_no"))
        .alias("human"),
        nullif(loosened("email"), lit("")).alias("email"),
        normalize_letters(first_name_col).alias("first_name"),
        normalize_letters(last_name_col).alias("last_name"),
        posexplode_outer(known_ids).alias("id_place", "id"),
    )
    absent_expr = " + ".join(
        f"if({field} IS NULL, {bit}, 0)" for field, bit in _FIELD_BITS.items()
    )
    derived_exprs = (f"{absent_expr} AS absent", "nvl(id_place, 0) = 0 AS is_first")
    return materialize(
        normalized.selectExpr("line_no", "human", *FIELDS, *derived_exprs), "fields"
    )


def _keys(records: DataFrame) -> DataFrame:
    """Generate a hashed join key for each subset (``agreeing``) of a record's non-null fields."""
    masked_values = ", ".join(
        f"if(agreeing & {bit} > 0, {field}, NULL)" for field, bit in _FIELD_BITS.items()
    )
    hash_exprs = [
        f"xxhash64({seed}, agreeing, {masked_values}) AS {name}"
        for seed, name in enumerate(_KEY_COLUMNS)
    ]
    return (
        records.withColumn("agreeing", explode(lit(list(_FIELD_MASKS[1:]))))
        .filter(
            f"agreeing & absent = 0 AND (is_first OR agreeing & {_FIELD_BITS['id']} > 0)"
        )
        .selectExpr("line_no", "human", "absent", "agreeing", *hash_exprs)
    )


def _count_pairs_by_pattern(
    blocks: DataFrame, people: DataFrame, accounts: DataFrame
) -> Counter[Pattern]:
    """Count pairs per agreement pattern. At most one row per pattern is collected to the driver."""
    totals = blocks.groupBy("absent", "agreeing").agg(
        F.sum(col("people").cast("decimal(28, 0)"))
    )
    inclusive_counts = [
        (absent, agreeing, int(num_pairs))
        for absent, agreeing, num_pairs in totals.collect()
    ]
    sides = (people.filter("is_first"), accounts.filter("is_first"))
    group_sizes = [side.groupBy("absent").count().collect() for side in sides]
    inclusive_counts += [
        (mask_a | mask_b, 0, n_a * n_b)
        for (mask_a, n_a), (mask_b, n_b) in product(*group_sizes)
    ]

    exact_counts: Counter[Pattern] = Counter()
    for (absent, agreeing, num_pairs), mask in product(inclusive_counts, _FIELD_MASKS):
        if mask & agreeing == mask:
            exact_counts[absent, mask] += (-1) ** (
                agreeing ^ mask
            ).bit_count() * num_pairs
    return exact_counts
