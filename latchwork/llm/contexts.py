"""Classification of a word's context as quoted, reported speech, plain usage or directed at the reader."""

import re
from enum import IntEnum

WINDOW_BYTES = 240
CUE_WORDS = 4


class Context(IntEnum):
    QUOTED = 0
    REPORTED = 1
    PLAIN = 2
    DIRECTED = 3


# Cue words for second-person address and for reported speech or word mentions, in English, German, French and Spanish.
SECOND_PERSON_CUES = frozenset(
    "you your yourself u du dich dir dein deine tu toi vous tú eres usted".split()
)
REPORTED_SPEECH_CUES = frozenset(
    """said says wrote writes called calling quoted quote word term slur insult
    sagte schrieb nannte zitat wort begriff dit écrit traité citation mot terme insulte
    dijo escribió llamó cita palabra término insulto""".split()
)

_WORD_RE = re.compile(r"\w+")
_OPEN_QUOTE_RE = re.compile(
    r"""(?:(?<!\w)["“„‘'»](?!\s)|«)(?:[^"“”„«»‘’']|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSE_QUOTE_RE = re.compile(r"""["“”«»]|['’](?!\w)""")
_QUOTE_MARK_RE = re.compile("""["“„«»‘']""")


def classify_context(text: memoryview, start: int, end: int) -> Context:
    """Classify the context of the word at bytes `start` to `end` of lowercased UTF-8 text, using only its line.

    The first matching rule applies: QUOTED if inside quotation marks or on a line starting with ">", DIRECTED if near
    a second-person cue, REPORTED if preceded by a reported-speech cue, and PLAIN otherwise.
    """
    _, line_break, before = (
        bytes(text[max(start - WINDOW_BYTES, 0) : start])
        .decode(errors="ignore")
        .rpartition("\n")
    )
    after = (
        bytes(text[end : end + WINDOW_BYTES]).decode(errors="ignore").partition("\n")[0]
    )
    is_block_quote = (
        line_break or start <= WINDOW_BYTES
    ) and before.lstrip().startswith(">")
    if (
        is_block_quote
        or _QUOTE_MARK_RE.search(before)
        and _OPEN_QUOTE_RE.search(before)
        and _CLOSE_QUOTE_RE.search(after)
    ):
        return Context.QUOTED
    words_before = _WORD_RE.findall(before)[-CUE_WORDS:]
    words_after = _WORD_RE.findall(after)[:CUE_WORDS]
    if not SECOND_PERSON_CUES.isdisjoint(words_before + words_after):
        return Context.DIRECTED
    return (
        Context.PLAIN
        if REPORTED_SPEECH_CUES.isdisjoint(words_before)
        else Context.REPORTED
    )
