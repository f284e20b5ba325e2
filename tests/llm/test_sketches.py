from tapewell.llm.sketches import with_canonical_key, with_minhash_sketch
from tapewell.sources.scratch import stage
from tests.llm.corpus import create_documents_df, replace_random_words, generate_text


def test_only_near_duplicates_in_same_group_share_canonical_key(spark):
    text = generate_text(0, 400)
    footer = generate_text(1, 60)
    duplicate_rows = [
        (seed, replace_random_words(text, seed, 3), "en", ["web", None][seed % 2])
        for seed in range(40)
    ]
    distinct_rows = [
        (seed, f"{generate_text(seed, 60)} {footer}") for seed in range(40, 140)
    ]
    distinct_rows += [(140, ""), (141, "two words"), (142, "two others")]
    sketches_df = stage(
        with_minhash_sketch(create_documents_df(spark, duplicate_rows + distinct_rows)),
        "sketches",
    )
    canonical_keys = dict(
        with_canonical_key(sketches_df, "doc_id", within="source")
        .select("doc_id", "original")
        .collect()
    )
    assert canonical_keys == {row[0]: row[0] % 2 for row in duplicate_rows} | {
        row[0]: row[0] for row in distinct_rows
    }
