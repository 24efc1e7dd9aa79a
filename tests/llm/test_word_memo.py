from limes.llm.word_memo import WordMemo


def test_runs_of_spaces_do_not_depend_on_earlier_texts():
    def encode(strings):
        return [s.replace("  ", "_").encode() for s in strings]  # a made-up vocabulary that merges two spaces

    for earlier in ("  a", "   \tfoo"):
        memo = WordMemo(encode)
        memo.encode([earlier])
        for text in ("a   b", "a  \tfoo"):
            assert memo.encode([text]) == WordMemo(encode).encode([text])
