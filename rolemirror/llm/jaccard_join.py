"""N-gram Jaccard self-join by grouped prefixes (GroupJoin: Bouros, Ge and Mamoulis, VLDB 2012).

With shingles ordered from rare to common, two similar sets must share a shingle in their prefixes.
Sets with the same size and prefix behave identically in every filter, so they are collapsed into a
group. Groups are joined on prefix shingles and filtered by size and position; only the remaining
pairs are expanded into members and verified. The join is exact, up to 64-bit hash collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from rolemirror.llm.phases import checkpoint_rows
from rolemirror.llm.shingle_sets import build_shingle_sets
from rolemirror.operators.graphs import connected_components
from rolemirror.operators.joins import inner_join, left_lookup
from rolemirror.operators.pair_join import pair_join
from rolemirror.operators.rows import keep_first


class JaccardJoin:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``width``
    words is one shingle. A null or blank text has an empty set and matches nothing. Every row is a
    document, so duplicate rows match each other. A component's id is null only if all its ids are.
    Texts are never truncated, and an empty input gives an empty result.
    The constructor reads the corpus eagerly; all methods reuse that work.
    """

    def __init__(self, docs: DataFrame, width: int = 5, percent: int = 75) -> None:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(f"impossible join: {width} words, {percent} percent")
        self._percent = percent
        self._documents = build_shingle_sets(docs, width, percent)

        # Shingles unique to a set sort first, which shortens the prefix.
        min_overlap = expr(f"(size * {percent} + 99) DIV 100")
        prefix = F.slice("shared", 1, (size("shared") - min_overlap + 1).cast("int"))
        linkable = self._documents.filter("shared IS NOT NULL")
        distinct = keep_first(linkable, ["digest"], isnull("doc_id"), "doc_id")
        self._sets = checkpoint_rows(
            distinct.withColumn("prefix", prefix).select(
                monotonically_increasing_id().alias("set"),
                xxhash64("size", "prefix").alias("group"),
                *("doc_id", "digest", "size", "prefix", "shared"),
            ),
            "sets",
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest connected id).

        A near-duplicate cluster has quadratically many links, but only a few are needed to connect
        it. A first pass therefore compares each set with a few candidates. The join then runs only
        between groups that are not yet connected, so it skips no link that could change the result.
        """
        sets = self._sets.selectExpr("set", "group", "digest", "set AS label")
        members = checkpoint_rows(
            _merged(sets, self._verified(self._leader_pairs())), "members"
        )
        cross_links = self._verified(
            _expand_group_pairs(self._group_pairs(members), members)
        )
        labels = _merged(
            members, cross_links.selectExpr("label_a AS a", "label_b AS b")
        )

        labelled = self._per_document(labels.select("digest", "label"))
        min_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
        linked = inner_join(labelled, min_ids, ["label"]).select(
            "doc_id", "size", "component_id"
        )
        singletons = self._unlinkable().select("doc_id", "size", "doc_id")
        return linked.union(singletons).toDF("doc_id", "n_shingles", "component_id")

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative_id`` (lowest id with the same set)."""
        members = self._per_document(
            self._sets.selectExpr("digest", "doc_id AS representative_id")
        )
        singletons = self._unlinkable().select("doc_id", "doc_id")
        return members.select("doc_id", "representative_id").union(singletons)

    def links(self) -> DataFrame:
        """Return each link between representatives once: ``doc_a``, ``doc_b``, ``similarity``."""
        members = self._sets.selectExpr("set", "group", "group AS label")
        pair_exprs = [
            f"group AS {name}_{side}" for side in "ab" for name in ("group", "label")
        ]
        self_pairs = (
            members.groupBy("group").count().filter("count > 1").selectExpr(*pair_exprs)
        )
        pairs = _expand_group_pairs(
            self._group_pairs(members).unionByName(self_pairs), members
        )
        links = self._verified(pairs.filter("label_a <> label_b OR a < b"))
        ids = array_sort(array("doc_a", "doc_b"))
        return links.select(ids[0].alias("doc_a"), ids[1].alias("doc_b"), "similarity")

    def _per_document(self, by_digest: DataFrame) -> DataFrame:
        linkable = self._documents.filter("shared IS NOT NULL").select(
            "doc_id", "size", "digest"
        )
        return checkpoint_rows(inner_join(linkable, by_digest, ["digest"]), "documents")

    def _unlinkable(self) -> DataFrame:
        return self._documents.filter("shared IS NULL")

    def _suffices(self, overlap: Column | str, size_a: str, size_b: str) -> Column:
        """Check whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        common = col(overlap) if isinstance(overlap, str) else overlap
        return 100 * common.cast("long") >= self._percent * (
            col(size_a) + col(size_b) - common
        )

    def _postings(self, groups: DataFrame) -> DataFrame:
        """Explode prefixes, adding the previous shingle (``before``) and a ``remaining`` count."""
        return groups.select(
            "*", posexplode("prefix").alias("place", "shingle")
        ).select(
            *groups.drop("prefix", "n_shared").columns,
            "shingle",
            get("prefix", col("place") - 1).alias("before"),
            (col("n_shared") - col("place")).alias("remaining"),
        )

    def _groups(self) -> DataFrame:
        """Return one row per group, with its lowest set id as ``head``."""
        n_shared = expr(f"size(prefix) + (size * {self._percent} + 99) DIV 100 - 1")
        heads = self._sets.groupBy("group", "size", "prefix").agg(
            F.min("set").alias("head")
        )
        return heads.withColumn("n_shared", n_shared)

    def _leader_pairs(self) -> DataFrame:
        """Return candidates ``(a, b)`` pairing each set with its group head and shingle leaders.

        A shingle's leader is the group with the lowest share of unique shingles, as is typical of
        an original among edited copies. Ties are broken by a per-shingle hash, so that one outlier
        cannot become the only candidate for a whole cluster. Each set gets up to three leaders.
        """
        unique_percent = expr("100 * (size - n_shared) DIV size")
        postings = self._postings(
            self._groups().withColumn("own_percent", unique_percent)
        )
        rank = shiftleft("own_percent", 32) + F.hash("shingle", "group")
        leaders = postings.groupBy("shingle").agg(
            F.min(rank).alias("rank"),
            *(
                min_by(name, rank).alias(f"its_{name}")
                for name in ("head", "size", "remaining")
            ),
        )
        candidates = inner_join(postings, leaders, ["shingle"]).withColumn(
            "its_head",
            when(
                (col("its_head") != col("head"))
                & self._suffices(
                    least("remaining", "its_remaining"), "size", "its_size"
                ),
                col("its_head"),
            ),
        )
        sort_keys = (col("rank"), F.hash("shingle", "group"), -col("remaining"))
        aggs = (
            min_by("its_head", when(isnotnull("its_head"), key)) for key in sort_keys
        )
        selected = candidates.groupBy("group").agg(
            array(F.min("head"), *aggs).alias("picks")
        )
        pairs = inner_join(self._sets.select("set", "group"), selected, ["group"])
        return pairs.selectExpr(
            "set AS a", "explode(array_distinct(picks)) AS b"
        ).filter("a <> b")

    def _group_pairs(self, members: DataFrame) -> DataFrame:
        """Return the pairs of ``(group, label)`` that pass the filters and differ in ``label``.

        A pair is evaluated at its first common shingle, where the preceding shingles differ and
        the remaining counts bound the overlap. For the smaller set that shingle lies in an even
        shorter prefix, so only that part is indexed. Postings are first joined to one summary per
        label, which avoids generating pairs within a cluster that already shares a label.
        """
        labels = members.select("group", "label").distinct()
        groups = inner_join(labels, self._groups().drop("head"), ["group"])
        postings = checkpoint_rows(self._postings(groups), "postings")

        def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
            names = df.drop("shingle").columns
            return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in names})

        probes = add_suffix(postings, "a")
        index = add_suffix(
            postings.filter(self._suffices("remaining", "size", "size")), "b"
        )
        is_uniform = expr(
            "count(before_b) = count(*) AND min(before_b) = max(before_b)"
        )
        summaries = index.groupBy("shingle", "label_b").agg(
            F.min("size_b").alias("size_b"),
            F.max("remaining_b").alias("remaining_b"),
            when(is_uniform, F.min("before_b")).alias("before_b"),
        )
        is_candidate = (
            (col("label_a") != col("label_b"))
            & (col("size_b") <= col("size_a"))
            & coalesce(col("before_a") != col("before_b"), lit(True))
            & self._suffices(least("remaining_a", "remaining_b"), "size_a", "size_b")
        )
        candidates = pair_join(probes, summaries, "shingle").filter(is_candidate)
        candidates = candidates.select(*probes.columns, "label_b")
        matches = pair_join(candidates, index, "shingle", "label_b").filter(
            is_candidate
        )
        return matches.selectExpr(
            "if(label_a < label_b, group_a, group_b) AS group_a",
            "least(label_a, label_b) AS label_a",
            "if(label_a < label_b, group_b, group_a) AS group_b",
            "greatest(label_a, label_b) AS label_b",
        ).distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep set pairs ``(a, b)`` that meet the threshold, adding doc ids and ``similarity``."""
        for side in "ab":
            sets = self._sets.select("set", "doc_id", "size", "shared")
            sets = sets.toDF(side, f"doc_{side}", f"size_{side}", f"shared_{side}")
            pairs = inner_join(pairs, sets, [side])
        overlap = size(array_intersect("shared_a", "shared_b"))
        return (
            pairs.filter(self._suffices(overlap, "size_a", "size_b"))
            .withColumn(
                "similarity", overlap / (col("size_a") + col("size_b") - overlap)
            )
            .drop("shared_a", "shared_b")
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the lowest id in each connected component, with all its columns.

    Rows with the same id, including null, are treated as one document and deduplicated to one row.
    """
    components = JaccardJoin(docs, width, percent).components()
    min_ids = components.filter("doc_id <=> component_id").select(
        struct("doc_id").alias("id")
    )
    join_key = struct(col("doc_id").cast("long").alias("doc_id"))
    keyed_docs = docs.select(join_key.alias("id"), struct("*").alias("row"))
    canonical_docs = keyed_docs.join(min_ids, "id", "left_semi")
    return keep_first(canonical_docs, ["id"], xxhash64("row.text")).select("row.*")


def _expand_group_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each group pair into all its member pairs ``(a, b)``."""
    for side in "ab":
        join_keys = f"group_{side}", f"label_{side}"
        sets = members.select("set", "group", "label").toDF(side, *join_keys)
        group_pairs = pair_join(group_pairs, sets, *join_keys)
    return group_pairs.select("a", "b", "label_a", "label_b")


def _merged(members: DataFrame, links: DataFrame) -> DataFrame:
    """Assign the same ``label`` to all members whose labels are connected by links ``(a, b)``."""
    components = connected_components(checkpoint_rows(links.select("a", "b"), "links"))
    merged = left_lookup(
        members, components.withColumnRenamed("node", "label"), ["label"]
    )
    return merged.withColumn("label", coalesce("component", "label")).drop("component")
