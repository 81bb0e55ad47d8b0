import random
from fractions import Fraction
from itertools import combinations

import pytest

from commerce_mart.llm import jobs, sql
from commerce_mart.llm.jaccard import JaccardJoin
from tests.llm.support import (
    assert_matches_sql,
    documents,
    ascii_lower,
    make_edge_case_rows,
    prose,
    split_on_whitespace,
)
from tests.support import assert_same_rows, collect_sorted_rows


def shingles(text, width):
    words = split_on_whitespace(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1 if words else 0))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard(rows, width, threshold):
    """Return similarities by linked index pair, and (doc_id, shingle count, component id) per row."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    links = {}
    for a, b in combinations(range(len(rows)), 2):
        similarity = Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]) or 1,
        )
        if similarity >= Fraction(str(threshold)):
            links[a, b] = float(similarity)
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return links, [
        (row[0], len(ngrams), root)
        for row, ngrams, root in zip(rows, shingle_sets, component_ids)
    ]


def make_near_duplicate_texts(seed):
    """Randomly edit small-vocabulary texts to produce chain and star clusters and near misses."""
    rng = random.Random(seed)
    texts = [rng.choices("abcdefg", k=rng.choice([2, 9, 30, 80])) for _ in range(12)]
    while len(texts) < 220:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 1)] = rng.choices(
                "abcxyz", k=rng.randint(0, 1)
            )
        texts.append(words)
    return list(zip(rng.sample(range(1_000), 220), dict.fromkeys(map(" ".join, texts))))


def test_job_matches_reference_sql(spark, sample_dir):
    components_df = jobs.ngram_jaccard_join(spark, sample_dir)
    path = f"{sample_dir}/documents.parquet"
    assert_matches_sql(components_df, sql.TRIGRAM_COMPONENTS, "documents", path)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.75)])
def test_links_and_components_match_brute_force(spark, width, threshold):
    rows = make_near_duplicate_texts(seed=width)
    links, components = brute_force_jaccard(rows, width, threshold)
    join = JaccardJoin.of(documents(spark, rows), width, threshold, block_bytes=1_000)
    assert_same_rows(collect_sorted_rows(join.components()), components)
    expected_pairs = [
        (*sorted((rows[a][0], rows[b][0])), similarity)
        for (a, b), similarity in links.items()
    ]
    assert expected_pairs
    assert_same_rows(collect_sorted_rows(join.links()), expected_pairs)


def test_threshold_is_inclusive_and_duplicates_share_a_representative(spark):
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "A b c d e f g h i",
        "a b c d e f g h x",
    ]
    join = JaccardJoin.of(documents(spark, enumerate(texts)), width=1, threshold=0.9)
    assert collect_sorted_rows(join.links()) == [(0, 1, 0.9)]
    assert collect_sorted_rows(join.membership()) == [(0, 0), (1, 1), (2, 1), (3, 3)]


@pytest.mark.parametrize(("own_words", "components"), [(2, 1), (16, 1_500)])
def test_candidate_count_is_linear_for_templated_pages(
    spark, monkeypatch, own_words, components
):
    original_candidates = JaccardJoin._candidates
    candidate_counts = []

    def spy_on_candidates(join, probes, postings):
        candidate_counts.append(
            probes.select("gram").join(postings.select("gram"), "gram").count()
        )
        return original_candidates(join, probes, postings)

    monkeypatch.setattr(JaccardJoin, "_candidates", spy_on_candidates)
    template = prose(random.Random(0), 100)
    pages = (
        template + "".join(f" {n}-{i}" for i in range(own_words)) for n in range(1_500)
    )
    components_df = JaccardJoin.of(documents(spark, enumerate(pages))).components()
    assert len(set(collect_sorted_rows(components_df, "component_id"))) == components
    assert sum(candidate_counts) < 25 * 1_500


def test_clusters_edge_case_rows_and_keeps_one_per_component(odd_documents):
    join = JaccardJoin.of(odd_documents)
    assert_same_rows(
        collect_sorted_rows(join.components()),
        brute_force_jaccard(make_edge_case_rows(), 5, 0.8)[1],
    )

    deduplicated_df = join.drop_near_copies()
    assert deduplicated_df.dtypes == odd_documents.dtypes
    rows = make_edge_case_rows()
    typical_text = dict(make_edge_case_rows())[7]
    for duplicate in (
        rows[4],
        rows[8],
        rows[10],
        *[(50, typical_text)] * 2,
        (None, typical_text),
        (None, "no id"),
    ):
        rows.remove(duplicate)
    assert_same_rows(collect_sorted_rows(deduplicated_df, "doc_id", "text"), rows)


def test_handles_empty_input_and_blank_texts(spark, no_documents):
    assert JaccardJoin.of(no_documents).components().count() == 0
    blank_text_join = JaccardJoin.of(documents(spark, [(1, None), (2, ""), (3, "")]))
    assert collect_sorted_rows(blank_text_join.components()) == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
    ]
