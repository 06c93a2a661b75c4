"""Tests for toxicity scoring. All insults and labels are synthetic."""

from math import exp, sqrt
from random import Random

import pytest

from billsieve.llm import queries, toxicity
from billsieve.llm.toxicity import Lexicon
from tests.llm.helpers import (
    collect_column,
    make_documents,
    make_edge_case_documents,
    generate_text,
    count_python_nodes,
)


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, toxic int")


def test_detects_obfuscated_terms_and_respects_exceptions(spark):
    cases = {
        "You IDIOT!": ["idiot*"],
        "1d10t5 everywhere": ["idiot*"],
        "such a 1o$er": ["loser"],
        "p@thetic, worthle$$": ["pathetic", "worthless"],
        "mоrоn": ["moron"],
        "you moron!you stup!d": ["moron", "stupid*"],
        "ｓｔüp\u200bid": ["stupid*"],
        "scum$$$ @clown": ["clown", "scum"],
        "just SHUT,\n up": ["shut up"],
        "an oxymoron, closer to a trashy novel": [],
        "the trash can is full of soap scum": [],
        "trash can trash": ["trash"],
        "room 5708 at 105 34": [],
    }
    assert collect_column(
        toxicity.score(make_documents(spark, cases)), "terms"
    ) == list(cases.values())


def test_classification_is_robust_to_document_length(spark):
    texts = [
        "He emptied the trash.",
        "You idiot.",
        f"Shut up, moron. {generate_text(Random(3), 2000)}",
    ]
    assert (
        collect_column(toxicity.drop_toxic(make_documents(spark, texts)), "text")
        == texts[:1]
    )


def test_homoglyph_normalization_is_case_insensitive():
    assert (
        toxicity.normalize_and_tokenize(["ГУПА"])
        == toxicity.normalize_and_tokenize(["гупа"])
        == [["ryna"]]
    )


def test_scores_match_reference_implementation(spark):
    rng = Random(1)
    lexicon = Lexicon({"ba": 1.5, "do*": 0.25, "ka ka": 3.0}, exceptions=("ku ba",))
    texts = [generate_text(rng, rng.randint(1, 900), "bdk") for _ in range(40)]
    expected = []
    for words in map(str.split, texts):
        bigrams = list(zip(["", *words], words, strict=False))
        weight = 1.5 * sqrt(
            words.count("ba") - bigrams.count(("ku", "ba"))
        ) + 3.0 * sqrt(bigrams.count(("ka", "ka")))
        weight += 0.25 * sum(
            sqrt(words.count(word)) for word in set(words) if word.startswith("do")
        )
        expected.append(
            1 / (1 + exp(-lexicon.bias - weight * (0.5 + 300 / (300 + len(words)))))
        )
    assert collect_column(
        toxicity.score(make_documents(spark, texts), lexicon), "score"
    ) == pytest.approx(expected)


def test_fit_learns_stems_downweights_benign_seeds_and_is_robust_to_near_duplicates(
    spark,
):
    rng = Random(2)

    def generate_toxic_text() -> str:
        return " ".join(
            [
                generate_text(rng, 100),
                *("zorx" + generate_text(rng, 1) for _ in range(3)),
            ]
        )

    duplicated_text = generate_toxic_text()
    clean = [generate_text(rng, 100) + " trash" for _ in range(200)]
    toxic = [generate_toxic_text() for _ in range(20)] + [
        f"{duplicated_text} {i}" for i in range(60)
    ]
    lexicon = toxicity.fit(
        make_documents(spark, clean + toxic),
        make_labels_df(spark, [0] * 200 + [1] * 79 + [None]),
    )
    learned_terms = set(lexicon.weights) - set(toxicity.INSULTS)
    assert "zorx*" in learned_terms and all(
        term.startswith("zorx") for term in learned_terms
    )
    unseen = [
        generate_toxic_text(),
        "you idiot",
        "trash",
        duplicated_text.replace("zorx", ""),
    ]
    assert (
        collect_column(
            toxicity.drop_toxic(make_documents(spark, unseen), lexicon), "text"
        )
        == unseen[2:]
    )


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    for labels in ([], [0] * 8, [1] * 8):
        assert (
            toxicity.fit(docs, make_labels_df(spark, labels)) == toxicity.SEED_LEXICON
        )
    fitted_lexicon = toxicity.fit(
        make_documents(spark, ["trash"]), make_labels_df(spark, [0])
    )
    assert (
        fitted_lexicon.weights["trash"] < 0.75 * toxicity.SEED_LEXICON.weights["trash"]
    )
    assert [
        (row.score < 0.01, row.terms) for row in toxicity.score(docs).collect()
    ] == [(True, [])] * docs.count()
    assert toxicity.drop_toxic(docs).collect() == docs.collect()
    assert toxicity.score(docs.limit(0)).count() == 0


def test_f1_score_on_held_out_documents(spark, sample_root):
    folder = str(sample_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, folder)
    assert count_python_nodes(scored_df) == 1
    labeled_df = scored_df.filter("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    assert (
        labeled_df.selectExpr(
            "2 * sum(predicted * toxic) / sum(predicted + toxic)"
        ).first()[0]
        > 0.97
    )
