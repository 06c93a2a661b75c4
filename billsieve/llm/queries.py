"""Queries that run each operator on its full input table in a folder, with the signature `query(spark, folder)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billsieve.functions.sql import aliased_columns
from billsieve.llm import (
    alignment,
    bpe,
    chat,
    decontamination,
    language,
    lexical_search,
    minhash,
    neighbours,
    pii,
    secret_scan,
    simhash,
    spans,
    token_files,
    toxicity,
)
from billsieve.llm.corpus import (
    default_tokenizer_path,
    held_out,
    read_documents,
    read_table,
)
from billsieve.llm.vocabulary import Vocabulary
from billsieve.storage import create_scratch_folder


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum doc_id among its near duplicates."""
    components = simhash.near_duplicates(read_documents(spark, folder))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using models trained without the 25% held-out split."""
    docs = read_documents(spark, folder)
    predictions = language.detect_language(docs, language.fit(docs.filter(~held_out())))
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def token_digests() -> list[Column]:
    """Return columns with the token count and SHA-256 digests of `ids` and `decoded`, for comparing runs."""
    return aliased_columns(
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(array_join(CAST(ids AS array<string>), ','), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    encoded = bpe.round_trip(
        read_documents(spark, folder), Vocabulary.load(default_tokenizer_path())
    )
    return encoded.select("doc_id", *token_digests())


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files, read them back and return each document's offset, token count and checksum."""
    output_folder = create_scratch_folder(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, folder, "documents"), output_folder, default_tokenizer_path()
    )
    stored_tokens = token_files.read_token_files(spark, output_folder)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def train_corpus_lexicon(
    spark: SparkSession, docs: DataFrame, folder: str
) -> toxicity.Lexicon:
    """Train a toxicity lexicon on `docs` and the folder's labels, excluding the 25% held-out split."""
    return toxicity.fit(docs, read_table(spark, folder, "labels").filter(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the rejection threshold."""
    docs = read_documents(spark, folder)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    scored = toxicity.score(docs, train_corpus_lexicon(spark, docs, folder))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format turns as ChatML with training loss spans, dropping conversations that are a prefix of another."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count and items as `item_id:distance`."""
    docs_with_leaks = decontamination.with_leaks(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    items_expr = "array_join(transform(leaks, leak -> concat_ws(':', leak.item_id, leak.distance)), ',')"
    return docs_with_leaks.select(
        "doc_id",
        *aliased_columns(
            contaminated="size(leaks) > 0",
            n_items="bigint(size(leaks))",
            items=items_expr,
        ),
    )


def _build_span_report(
    docs_with_spans: DataFrame, known_kinds: tuple[str, ...]
) -> DataFrame:
    all_spans = F.col("spans")
    return docs_with_spans.select(
        "doc_id",
        *(
            F.size(spans.filter_by_kind(all_spans, kind))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(
            spans.format_spans(spans.filter_by_kind(all_spans, *known_kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of known-format matches, plus all spans."""
    return _build_span_report(
        secret_scan.find_secrets(read_documents(spark, folder)), secret_scan.KNOWN_KINDS
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII: counts and a digest of known-format matches, plus all spans."""
    tagger = pii.fit(read_table(spark, folder, "documents"))
    return _build_span_report(
        pii.find_pii(read_documents(spark, folder), tagger), pii.KNOWN_KINDS
    )


def minhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 4-word shingle count and the minimum doc_id in its connected component at 80% similarity."""
    return minhash.find_near_duplicates(
        read_documents(spark, folder), minhash.MinHashConfig(shingle_words=4)
    )


def default_tokenizer_pair() -> alignment.TokenizerPair:
    """Load the byte-level BPE and SentencePiece models from the tokenizer folder."""
    return alignment.TokenizerPair.load(
        default_tokenizer_path(), default_tokenizer_path("piece_bpe_32k.model")
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's tokens between two tokenizers and report how typical the alignment is for the corpus."""
    aligned = alignment.align(read_documents(spark, folder), default_tokenizer_pair())
    return aligned.select(
        "*", *aliased_columns(groups_sha256="IF(groups = '', '', sha2(groups, 256))")
    ).drop("groups")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents by lexical relevance for each benchmark item."""
    return lexical_search.search(
        read_documents(spark, folder), read_table(spark, folder, "benchmark"), k=50
    )
