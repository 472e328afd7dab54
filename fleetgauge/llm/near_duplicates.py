"""Near-duplicate clustering with b-bit MinHash, verified against full shingle sets.

1. Link documents with identical shingle sets and pick one representative per set.
2. Compare packed signatures within each LSH bucket to find candidate pairs. Each connected component of these
   pairs is a *candidate group*.
3. Verify the pairs in each candidate group against their texts, so a text is shuffled once, not once per band.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from fleetgauge.llm.components import TaskSizes, link_within_groups
from fleetgauge.llm.frames import Stage, materialize, scratch, with_struct_fields
from fleetgauge.llm.minhash import SKETCH_SCHEMA, MinHash
from fleetgauge.llm.text import text_udf

# A row with a signature takes about as much memory as this many shingles.
_SIGNATURE_WEIGHT = 16


def _assign_candidate_buckets(
    representatives: DataFrame, scheme: MinHash, stage: Stage
) -> DataFrame:
    """Assign each document to the LSH buckets (`group`) to search for its near-duplicates.

    Boilerplate skews a few buckets with otherwise dissimilar documents. Near-duplicates share several buckets and
    only need to be compared in the smallest one (prefix filtering; Chaudhuri et al., ICDE 2006). If they share n,
    the smallest is not among either document's n - 1 largest buckets, so every document can skip those.
    """
    banded = representatives.select(explode("bands").alias("group"), "node", "version")
    shared_buckets = stage(banded.groupBy("group").count().filter("count > 1"))
    largest_first = Window.partitionBy("node", "version").orderBy(
        desc("count"), "group"
    )
    ranked = banded.join(shared_buckets, "group").withColumn(
        "rank", row_number().over(largest_first)
    )
    return ranked.filter(col("rank") >= scheme.shared_bands).select(banded.columns)


def _find_candidate_groups(
    representatives: DataFrame, scheme: MinHash, sizes: TaskSizes, stage: Stage
) -> DataFrame:
    """Return the candidate `group` of each `node` that has a likely near-duplicate."""
    signatures = representatives.select(
        "node", "version", "signature", lit(_SIGNATURE_WEIGHT).alias("weight")
    )
    members = _assign_candidate_buckets(representatives, scheme, stage).join(
        signatures, ["node", "version"]
    )
    links = link_within_groups(members, scheme.likely_pairs, stage, sizes)
    roots = links.select("component").distinct()
    return links.union(roots.select("component", "component")).toDF("node", "group")


def near_duplicate_classes(
    docs: DataFrame, scheme: MinHash = MinHash(), sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the connected component, and only the document with that id is kept. Texts
    are split into words on ASCII whitespace, with A to Z lowercased.

    A null or blank text has no shingles and is never linked. A row with a null id is not linked either; it gets a
    null `component_id` and is kept. Rows that share an id count as one document with the links of all its texts.
    Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("node"),
        xxhash64("text").alias("version"),
        "text",
    )
    with scratch(docs.sparkSession) as stage:
        sketches = stage(
            with_struct_fields(
                texts, text_udf(scheme.sketch, SKETCH_SCHEMA)("text")
            ).drop("text")
        )
        valid_sketches = sketches.filter("n_shingles > 0 AND node IS NOT NULL")
        representative = min_by(
            struct("node", "version", "n_shingles", "signature", "bands"), "node"
        )
        shingle_sets = valid_sketches.groupBy("set_digest").agg(
            representative.alias("first"), count("*").alias("copies")
        )
        representatives = stage(shingle_sets.select("set_digest", "copies", "first.*"))
        duplicated_sets = representatives.filter("copies > 1").select(
            "set_digest", col("node").alias("component")
        )
        exact_links = (
            valid_sketches.join(duplicated_sets, "set_digest")
            .filter("node != component")
            .select("node", "component")
        )

        weight = (col("n_shingles") + _SIGNATURE_WEIGHT).alias("weight")
        candidate_groups = _find_candidate_groups(representatives, scheme, sizes, stage)
        candidates = representatives.select(
            "node", "version", "signature", weight
        ).join(candidate_groups, "node")
        members = candidates.join(texts, ["node", "version"]).dropDuplicates(
            ["node", "version"]
        )
        components = link_within_groups(
            members, scheme.confirmed_pairs, stage, sizes, known=exact_links
        )
        return materialize(
            sketches.join(components, "node", "left").select(
                col("node").alias("doc_id"),
                "n_shingles",
                coalesce("component", "node").alias("component_id"),
                col("component").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Return the rows that `near_duplicate_classes` keeps, deduplicated on `doc_id` and `text`."""
    duplicate_ids = (
        near_duplicate_classes(docs, scheme, sizes).filter("NOT kept").select("doc_id")
    )
    return (
        docs.join(duplicate_ids, "doc_id", "left_anti")
        .dropDuplicates(["doc_id", "text"])
        .to(docs.schema)
    )
