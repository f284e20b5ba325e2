import random
import re
from itertools import pairwise

import pytest

from tapewell.llm import queries
from tapewell.llm.license_texts import LicenseTemplate
from tapewell.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_matches(
    text: str, templates: list[LicenseTemplate], threshold: float
) -> list[tuple]:
    """Compute the expected matches by comparing every block against every template."""
    words = tokenize(text)
    stride = max(len(tokenize(template.text)) - 1 for template in templates)
    return sorted(
        (start, template.label, containment)
        for template in templates
        for template_bigrams in [set(pairwise(tokenize(template.text)))]
        for start in range(0, len(words), stride)
        for containment in [
            len(template_bigrams & set(pairwise(words[start : start + 2 * stride + 1])))
            / len(template_bigrams)
        ]
        if containment >= threshold
    )


@pytest.mark.parametrize("threshold", [0.4, 0.75, 1])
def test_filtered_scan_matches_brute_force(spark, threshold):
    rng = random.Random(0)

    def generate_letters(count: int) -> str:
        return " ".join(rng.choices("aaabbcdef", k=count))

    templates = [
        LicenseTemplate(f"t{size}", f"t{size}", generate_letters(size))
        for size in range(2, 17)
    ]
    rows = [
        (
            doc_id,
            f"{generate_letters(doc_id % 40)} {replace_random_words(rng.choice(templates).text, doc_id, doc_id % 2)} {generate_letters(9)}",
        )
        for doc_id in range(150)
    ]
    matches_by_id = {
        row.doc_id: row.matches
        for row in scan_licenses(
            create_documents_df(spark, rows), templates, threshold
        ).collect()
    }
    assert matches_by_id == {
        doc_id: brute_force_matches(text, templates, threshold) for doc_id, text in rows
    }


def test_labels_notices_phrases_and_edge_case_rows(spark, tmp_path):
    wrapped_notice = (
        "# Redistribution and use in source and binary forms, with or\n# without changes, are permitted provided\n"
        "# that the following conditions are met:"
    )
    expected = {
        "Under the MIT-license; CC BY-NC, cc_by_nc": (
            3,
            0,
            7,
            "cc-by-nc,mit",
            "cc-by-nc,mit",
            1,
        ),
        generate_text(1, 100_000)
        + " Apache License, Version 2.0": (
            1,
            100_000,
            100_000,
            "apache-2",
            "apache-2",
            1,
        ),
        f"{generate_text(2)}\n{wrapped_notice}\n{generate_text(3)}": (
            0,
            None,
            None,
            "",
            "bsd",
            0.9,
        ),
        "the GNU Lesser General Public License, version 3.": (
            0,
            None,
            None,
            "",
            "lgpl-3",
            1,
        ),
        "All rights reserved. CC BY-NC-SA 4.0": (
            1,
            3,
            3,
            "cc-by-nc",
            "all-rights-reserved,cc-by-nc,cc-by-nc-sa",
            1,
        ),
        "rights were reserved for all, thunder the mit license, cc by ncé": (
            0,
            None,
            None,
            "",
            "",
            0,
        ),
        "ends with cc by": (0, None, None, "", "", 0),
        "nc starts the next": (0, None, None, "", "", 0),
    }
    rows = [*enumerate(expected), *EDGE_CASE_ROWS]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "n_words", "matches", "blocks"
    )
    docs.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.license_labels(spark, str(tmp_path)).collect()
    actual_by_id = {row.doc_id: row for row in actual}
    assert len(actual) == len(rows)
    for doc_id, text, *_ in rows:
        assert actual_by_id[doc_id][1:] == (
            len(tokenize(text)),
            *expected.get(text, (0, None, None, "", "", 0)),
        )


def test_handles_empty_input_and_rejects_single_word_template(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(
            create_documents_df(spark, []), [LicenseTemplate("x", "x", "word")]
        )
