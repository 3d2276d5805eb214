"""Tests for WordPiece token counts against a naive greedy longest-match reference."""

from random import Random

from tokenizers import Tokenizer, models, pre_tokenizers

from phreatic.llm.jobs import PIECE_VOCABULARY_FILE
from phreatic.llm.resources import resolve_tokenizer_path
from phreatic.llm.token_counts import WordPieceAutomaton, count_tokens, read_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, assert_same_rows, documents


def _count_greedy_tokens(word, vocabulary):
    n_tokens, start, max_length = 0, 0, max(map(len, vocabulary))
    while start < len(word):
        prefix = "##" if start else ""
        ends = (
            end
            for end in range(start + max_length, start, -1)
            if prefix + word[start:end] in vocabulary
        )
        if (start := next(ends, None)) is None:
            return None
        n_tokens += 1
    return n_tokens


def test_automaton_matches_greedy_reference_on_random_vocabularies():
    rng = Random(1)

    def random_word(max_length):
        return "".join(rng.choices("abc", k=rng.randint(1, max_length)))

    for _ in range(300):
        vocabulary = {
            rng.choice(("", "##")) + random_word(4) for _ in range(rng.randint(1, 30))
        }
        automaton = WordPieceAutomaton(vocabulary)
        for text in (random_word(12) for _ in range(40)):
            assert automaton.count(text) == _count_greedy_tokens(text, vocabulary)


def test_edge_case_counts_match_wordpiece_tokenizer(spark):
    vocabulary = read_vocabulary(resolve_tokenizer_path(PIECE_VOCABULARY_FILE))
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(models.WordPiece(token_to_id, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def reference_counts(text):
        if text.isalpha():
            return 1, _count_greedy_tokens(text, token_to_id), 0
        encoded = tokenizer.encode(text)
        return len(set(encoded.word_ids)), len(encoded.ids), encoded.ids.count(0)

    counts_df = count_tokens(documents(spark, EDGE_CASE_ROWS), vocabulary)
    expected = [
        (doc_id, *reference_counts(text or ""), "a.b")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown", "`a.b`"),
        expected,
    )


def test_reads_vocabulary_from_text_file(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n##a\n", encoding="utf-8")
    automaton = WordPieceAutomaton(read_vocabulary(tmp_path / "vocab.txt"))
    assert [
        automaton.count(word) for word in ("unable", "unaable", "unab", "able")
    ] == [2, 3, None, None]
