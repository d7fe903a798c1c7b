"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and lexicon entry. Learned transitions use
neighbouring words to disambiguate words shared by several languages, and forward-backward gives each word a
probability per language. Code-switched text is therefore reported as language spans as well as a single label.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    lit,
    max_by,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    try_divide,
    xxhash64,
)

from cartcast import storage
from cartcast.llm.arrays import (
    lengths_to_offsets,
    distinct,
    factorize_hashes,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from cartcast.llm.crf import Crf, SequenceBatch, Features, fit_crf
from cartcast.llm.lexicon import Lexicon, ShardedLexicon
from cartcast.llm.tasks import annotate, group_records_by_text, pack_rows, unpack_rows
from cartcast.llm.text import TextBatch, Words, in_categories
from cartcast.llm.vocabulary import term_counts
from cartcast.operators.ranking import get_top_n_per_group
from cartcast.schemas import InvalidInput

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_OUTPUT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start long, end long, lang string>>"
_FEATURE_BITS = 16
_MAX_AFFIX = 4
_MAX_NGRAM = 3
# A training phrase is up to 8 words of up to 30 characters. Scripts without spaces are split at that length.
_PHRASE_PATTERN = r"(?:\S{1,30}\s?){1,8}"
# Most texts contain at least this many phrases, so proportionally fewer texts need to be sampled.
_PHRASES_PER_TEXT = 4
_PHRASES_PER_SEQUENCE = 6
_SWITCH_PROBABILITY = 0.25
_PHRASES_PER_STEP = 240
_MIN_STEPS = 200


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model. ``languages`` holds the label names of ``crf``.

    A small ``lexicon`` is held in memory and serialized with the tasks. A large one is searched on executors' disks.
    """

    languages: list[str]
    lexicon: Lexicon | ShardedLexicon
    crf: Crf


def fit_language_model(
    labelled: DataFrame,
    max_phrases: int = 24_000,
    max_shipped_words: int = 1_000_000,
    seed: int = 0,
    min_count: int = 2,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns. Rows with a null or ``und`` language are skipped.

    The lexicon is built from all remaining rows and keeps words that occur at least ``min_count`` times. Rarer words
    act as out-of-vocabulary examples, so the CRF also learns to predict from spelling alone. ``max_shipped_words``
    controls whether the lexicon is serialized with the tasks or distributed as files, and does not affect results.

    The CRF is fitted on at most ``max_phrases`` distinct phrases, an equal number per language, sampled by hash
    from anywhere in the texts. Code-switched examples are created by concatenating phrases of different languages.
    With no training data, the model predicts ``und`` for every text.
    """
    train_df = labelled.select(col("lang").cast("string").alias("label"), "text")
    train_df = train_df.filter(
        (col("label") != UNDETERMINED) & col("text").rlike(r"\p{L}")
    )
    sizes_df = train_df.groupBy("label").agg(
        struct(count("*"), F.sum(octet_length("text")))
    )
    sizes = dict(sizes_df.take(MAX_LANGUAGES + 1))
    if len(sizes) > MAX_LANGUAGES:
        raise InvalidInput(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = sorted(sizes)
    label_idx = (
        array_position(lit(languages).cast("array<string>"), col("label")).cast("int")
        - 1
    )
    n_docs, n_bytes = (
        get(lit([sizes[name][k] for name in languages]).cast("array<long>"), label_idx)
        for k in (0, 1)
    )

    counts_df = term_counts(train_df, sum(size for _, size in sizes.values()))
    term_freqs_df = counts_df.withColumns(
        {"language": label_idx, "rate": col("count") / n_bytes}
    )
    entries_df = storage.stage_to_parquet(
        _build_lexicon_entries(term_freqs_df, min_count), "lexicon"
    )
    lexicon = (
        Lexicon.of(entries_df.toArrow())
        if entries_df.count() <= max_shipped_words
        else ShardedLexicon.of(entries_df)
    )

    n_per_language = max(1, max_phrases // max(1, len(languages)))
    sampled_docs_df = train_df.filter(
        pmod(xxhash64("text", lit(seed)), n_docs) < n_per_language / _PHRASES_PER_TEXT
    )
    phrase = explode(regexp_extract_all("text", lit(_PHRASE_PATTERN), 0))
    phrases_df = sampled_docs_df.select(
        label_idx.alias("language"), phrase.alias("phrase")
    ).distinct()
    sample = get_top_n_per_group(
        phrases_df,
        n_per_language,
        [xxhash64("phrase", lit(seed)), "phrase"],
        ["language"],
    )

    sample = sorted(sample.select("language", "rank", "phrase").collect())
    local_lexicon = (
        lexicon
        if isinstance(lexicon, Lexicon)
        else _load_lexicon_for_texts(
            TextBatch(row.phrase for row in sample), entries_df
        )
    )
    batches = list(_iter_training_batches(sample, local_lexicon, seed))
    epochs = max(2, _MIN_STEPS // max(1, len(batches)))
    crf = fit_crf(batches, max(1, len(languages)), 1 << _FEATURE_BITS, epochs)
    return LanguageModel(languages or [UNDETERMINED], lexicon, crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` columns, computed over each full text.

    ``lang_pred`` is the language with the largest expected fraction of the words, with ties broken by name, and
    ``score`` is that fraction. A span is a run of words with the same most probable language. A text that is null
    or has no letters gets ``und``, a score of 0 and no spans.
    """
    return annotate(docs, partial(_identify_batch, model), _OUTPUT_SCHEMA)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, whose predicted language reaches ``min_score`` and is in ``languages``, if given."""
    predictions_df = identify_languages(pack_rows(docs, "text"), model)
    is_allowed = (
        col("lang_pred") != UNDETERMINED
        if languages is None
        else col("lang_pred").isin(languages)
    )
    return unpack_rows(predictions_df.filter(is_allowed & (col("score") >= min_score)))


def _build_lexicon_entries(term_freqs_df: DataFrame, min_count: int) -> DataFrame:
    """Build an ``entry`` per ``term``, encoding the language with the highest ``rate`` and its share in quarters."""
    rate = F.round(col("rate") * 1e15).cast("long")
    share_bucket = floor(try_divide(4 * F.max(rate), F.sum(rate)))
    entry = (
        1
        + 5 * max_by("language", struct(rate, "language"))
        + coalesce(share_bucket, lit(0))
    )
    entries_df = term_freqs_df.groupBy("bucket", "term").agg(
        entry.cast("short").alias("entry"), F.sum("count").alias("count")
    )
    return entries_df.filter(col("count") >= min_count).select("term", "entry")


def _load_lexicon_for_texts(texts: TextBatch, entries_df: DataFrame) -> Lexicon:
    """Load only the lexicon entries for words that occur in ``texts``."""
    terms = pa.table(
        {"term": distinct(_words_with_letters(texts).hashes).view(np.int64)}
    )
    return Lexicon.of(
        entries_df.join(
            broadcast(entries_df.sparkSession.createDataFrame(terms)), "term"
        ).toArrow()
    )


def _iter_training_batches(
    phrases: list[tuple[int, int, str]], lexicon: Lexicon, seed: int
) -> Iterator[SequenceBatch]:
    """Shuffle short monolingual runs of phrases and yield them as mini-batches of sequences."""
    rng = np.random.default_rng(seed)
    run_ids = np.cumsum(rng.random(len(phrases)) < _SWITCH_PROBABILITY)
    order = np.argsort(rng.permutation(len(phrases) + 1)[run_ids], kind="stable")
    for start in range(0, len(order), _PHRASES_PER_STEP):
        languages, _, batch_phrases = zip(
            *(phrases[k] for k in order[start : start + _PHRASES_PER_STEP])
        )
        words = _words_with_letters(TextBatch(batch_phrases))
        bounds = np.append(words.bounds[:-1:_PHRASES_PER_SEQUENCE], len(words))
        features = _extract_features(words, np.arange(len(words)), lexicon).compact()
        yield SequenceBatch(features, bounds, np.array(languages)[words.text_of])


def _words_with_letters(texts: TextBatch) -> Words:
    """Return the terms that contain a letter, since numbers carry no language signal."""
    terms = texts.terms()
    has_no_letters = ~np.logical_or.reduceat(
        in_categories("L").take(texts.codes), terms.starts
    )
    terms.symbols[
        concat_ranges(terms.starts[has_no_letters], terms.lengths[has_no_letters])
    ] = 0
    return Words(texts, terms.symbols)


def _extract_features(
    words: Words, indices: np.ndarray, lexicon: Lexicon | ShardedLexicon
) -> Features:
    """Extract hashed features for the words at ``indices``: the word itself, lexicon entry, affixes and n-grams."""
    lengths = words.lengths[indices]
    hashes = words.hashes[indices]
    word_ids = np.arange(len(indices))
    bounds = lengths_to_offsets(lengths)
    char_to_word = parent_indices(bounds)
    chars = words.symbols[concat_ranges(words.starts[indices], lengths)].astype(
        np.uint64
    )
    remaining_chars = bounds[1:][char_to_word] - np.arange(len(chars))
    templates = [(word_ids, hashes), (word_ids, lexicon.entries_of(hashes))]
    ngrams = np.zeros_like(chars)
    for n in range(1, _MAX_AFFIX + 1):
        ngrams = ngrams * 0x110001 + np.roll(chars, 1 - n)
        eligible_ids = np.flatnonzero(lengths >= n)
        templates += [
            (eligible_ids, ngrams[bounds[eligible_ids]]),
            (eligible_ids, ngrams[bounds[eligible_ids + 1] - n]),
        ]
        if n <= _MAX_NGRAM:
            is_complete = remaining_chars >= n
            templates.append((char_to_word[is_complete], ngrams[is_complete]))
    values = np.concatenate(
        [
            values + (template_id << 56)
            for template_id, (_, values) in enumerate(templates)
        ]
    )
    feature_ids = (mix64(values) >> (64 - _FEATURE_BITS)).view(np.int64)
    return Features(
        np.concatenate([items for items, _ in templates]), feature_ids, len(indices)
    )


def _identify_batch(model: LanguageModel, texts: TextBatch) -> dict:
    words = _words_with_letters(texts)
    unique_indices, inverse_indices = factorize_hashes(words.hashes)
    scores = model.crf.scores(
        _extract_features(words, unique_indices, model.lexicon)
    ).take(inverse_indices, axis=1)
    marginals = model.crf.marginals(scores, words.bounds)

    label_names = np.array([*model.languages, UNDETERMINED], object)
    mean_probs = np.stack(
        [np.bincount(words.text_of, row, len(texts)) for row in marginals]
    ) / np.maximum(words.counts, 1)
    predicted = label_names[np.where(words.counts > 0, mean_probs.argmax(0), -1)]
    labels = marginals.argmax(0)
    runs = run_offsets(words.text_of, labels)
    start, end = words.offsets(runs[:-1], runs[1:] - 1)
    lang = pa.array(label_names[labels[runs[:-1]]], pa.string())
    return {
        "lang_pred": predicted,
        "score": np.where(predicted == UNDETERMINED, 0.0, mean_probs.max(0).round(6)),
        "lang_spans": group_records_by_text(
            words.text_of[runs[:-1]], len(texts), start=start, end=end, lang=lang
        ),
    }
