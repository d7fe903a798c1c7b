"""Text generators and edge-case rows for the corpus tests. All text is synthetic."""

import random
import re

from cartcast.llm.text import WORD_PATTERN
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka lo mi tu ra ne shi wo ya ku".split(),
    "bb": "str eng berg schw ung eich pf tz old ck".split(),
    "cc": "жа ло ми ту ра не ши во я ку".split(),
}

# Names that the transformations use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row id key label salt size rank slice shard bucket digest count weight score kept copy copies target leaks
    n_words n_removed n_tokens licenses lang_pred predicted segments component_id contaminated
""".split()


def generate_text(n_words, seed, lang="aa"):
    """Generate random words in a synthetic language, so that texts with different seeds share no passage."""
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_words(text, positions):
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"other{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def words_of(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(WORD_PATTERN, text or "")


def create_documents_df(spark, texts):
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return create_df(
        spark,
        [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def collect_by_doc_id(df, *columns):
    """Collect columns ordered by ``doc_id``, as plain values for one column or tuples for several."""
    rows = df.orderBy("doc_id").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def make_edge_case_rows():
    """Return rows with nulls in each column, empty and very long texts, a very long word, and duplicate texts and rows."""
    normal_text = generate_text(80, "ordinary")
    return [
        (1, normal_text, "aa", "web"),
        (2, normal_text, "aa", "books"),
        (3, None, "aa", "web"),
        (4, "", "bb", "web"),
        (5, " \t\r\n\v\f", "bb", ""),
        (6, generate_text(70, "unlabelled", "bb"), None, None),
        (7, generate_text(40_000, "long", "bb"), "bb", "books"),
        (8, "z" * 20_000, None, "web"),
        (9, "12 345 … \U0001f600 \x00", None, "web"),
        (10, generate_text(60, "twice"), "aa", "web"),
        (10, generate_text(60, "twice"), "aa", "web"),
        (None, generate_text(60, "nameless"), "aa", "web"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df):
    """Add a string column for each of ``CONFLICTING_COLUMN_NAMES``, plus one whose name needs quoting."""
    return df.selectExpr(
        "*",
        *[f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]],
    )
