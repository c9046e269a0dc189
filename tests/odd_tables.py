"""Small input tables of edge-case rows. All data, including the malformed JSON, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# These two sort one way by code point and the other way by UTF-16 code unit.
WIDE_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
SMILEY = "\N{GRINNING FACE}"
START = datetime(2025, 3, 3, 22, tzinfo=UTC)

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_ENTRY_COLUMNS = {"lang": _TEXT, "model": _TEXT, "form": _TEXT, "lemma": _TEXT}
COLUMNS = {
    "lexicon": _ENTRY_COLUMNS,
    "model_catalog": _ENTRY_COLUMNS,
    "texts": dict(
        text_id=_ID,
        batch_id=_ID,
        lang=_TEXT,
        text=_TEXT,
        written_at=_TIME,
        arrived_at=_TIME,
    ),
    "keyed_texts": dict(
        entry_id=_ID,
        batch_id=_ID,
        line_key=_ID,
        lang=_TEXT,
        text=_TEXT,
        sent_at=_TIME,
        arrived_at=_TIME,
    ),
    "term_counts": dict(
        batch_id=_ID, lang=_TEXT, term=_TEXT, freq=pa.int32(), arrived_at=_TIME
    ),
    "ngram_counts": dict(
        batch_id=_ID, lang=_TEXT, original_form=_TEXT, freq=pa.int32()
    ),
    "requests": dict(
        request_id=_ID,
        route=_TEXT,
        lang=_TEXT,
        body=_TEXT,
        sent_at=_TIME,
        arrived_at=_TIME,
    ),
    "annotated_sentences": dict(
        sentence_id=_ID,
        lang=_TEXT,
        fold=_TEXT,
        tokens=pa.list_(pa.struct({"form": _TEXT, "lemma": _TEXT})),
    ),
}


def write(path: Path, table: str, rows) -> str:
    """Write tuples to a Parquet file using the schema of ``table``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(COLUMNS[table], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[table])), path)
    return str(path)


def _parse_entries(lang: str, model: str, pairs: str) -> list[tuple]:
    return [(lang, model, *pair.split(">")) for pair in pairs.split("|")]


LEXICON = [
    *_parse_entries(
        "en",
        "lemma_antbnc",
        "cats>cat|cats>cat|cat>cat|dogs>dog|were>be|ran>run|running>run|cafés>café",
    ),
    *_parse_entries(
        "en",
        "lemma_antbnc",
        "leaves>leave|leaves>leaf|saw>see|saw>saw|gonna>going to|uh>|padded> pad ",
    ),
    *_parse_entries(
        "en",
        "lemma_antbnc",
        f"black cats>panther|etc.>et cetera|>nothing|{WIDE_A}>x|{SMILEY}>x|2>two",
    ),
    *_parse_entries(
        "en",
        "lemma_antbnc",
        "foundings>founding|founding>found|found>find|tick>tock|tock>tack|tack>tick",
    ),
    *_parse_entries("en", "lemma_antbnc", "ticks>tock|tickings>ticks"),
    ("en", "lemma_antbnc", "mice", None),
    ("en", "lemma_antbnc", "dogs", None),
    ("en", "lemma", "birds", "bird"),
    *_parse_entries("fr", "lemma", "chevaux>cheval|yeux>œil"),
    *_parse_entries("de", "lemma", "Häuser>Haus|häuser>hausen"),
    *_parse_entries("es", "lemma", "niños>niño"),
    *_parse_entries("el", "lemma", "λόγους>λόγος"),
    *_parse_entries("nb", "lemma", "studenter>student|studentene>student"),
    ("no", "lemma", "studenter", "never used"),
    ("pt", "lemma", "gatos", None),
]

CATALOG = [
    *_parse_entries("en", "lemma_antbnc", "cats>cat|dogs>hound|mice>mouse|cat>feline"),
    *_parse_entries("fr", "lemma", "chevaux>cheval|yeux>œil"),
    *_parse_entries("pt", "lemma", "gatos>gato|gatos>gatinho"),
    *_parse_entries("fi", "lemma", "talot>talo"),
    *_parse_entries("../en", "lemma", "cats>escaped"),
    *_parse_entries("", "lemma", "cats>blank"),
    ("de", "lemma_small", "Häuser", "Hütte"),
]

_EDGE_CASE_TEXTS = [
    None,
    "",
    " \r\n\t",
    "?!...",
    "The cats were running.",
    '(cats), "dogs"! don\'t e-mail U.S. etc.',
    "\x01cats dogs\x1f",
    "cats\N{NO-BREAK SPACE}dogs\x0bran\x0cran \x00",
    "uh padded gonna uh",
    "Cats CATS cafe\N{COMBINING ACUTE ACCENT}s CAFÉS Häuser HÄUSER ΛΌΓΟΥΣ",
    f"{WIDE_A} {SMILEY} 2 42 a\\b {{braces}}",
    "foundings tickings tick found leaves saw mice birds",
    f"runing runnning rumning Running rnuning runnin{SMILEY} leavess founds ticking dogscats foundingsticks catdogs",
    "studentene gatos chevaux niños",
    "x" * 3000 + " cats" * 50,
]
_LANG_CODES = ["en", "fr", "de", "el", "no", "nb", "pt", "EN", "fr ", "", "../en", None]
_WORDS = "black cats cat dogs ran run , gonna going to leaves saw mice . The studenter".split()
_TERMS = [
    "cat",
    "cats",
    " cats ",
    "ran",
    "run",
    "black cats",
    "black cat",
    "",
    " ",
    "uh",
    WIDE_A,
    SMILEY,
    '"a\\\x1f"',
]
_DELAYS = [
    timedelta(0),
    timedelta(hours=3),
    timedelta(days=1),
    timedelta(days=1, microseconds=1),
    -timedelta(days=900),
]

_BODIES = [
    None,
    "",
    "  ",
    "{}",
    "[{}]",
    "{'a':'b'}",
    '{"a":"b",}',
    '{"a":"b"} x',
    '{"a":"raw\nbreak"}',
    '{"a":"cut',
    '{"a":1}',
    '{"a":null}',
    '{"a":1,"a":"cats"}',
    '{"9":"cats","2":"dogs \\"gatos\\"\\u001f.","\\u0039":"ran studenter"}',
    json.dumps({str(20 - i): f"cats {i} {SMILEY}" for i in range(12)}, indent=2),
    '{"lines":{}}',
    '{"lines":["cats"],"cats":1}',
    '{"lines":{"cats":"5"}}',
    '{"lines":{"cats":0,"cat":3,"":1,"gatos":-2.7,"lines":4},"cats":5,"gatos":"9","other":1}',
    '{"lines":{"cats":9223372036854775807}}',
    '{"lines":{"cats":9223372036854775808}}',
    json.dumps({"lines": {WIDE_A: 1, SMILEY: 2, WIDE_A * 2: 3, SMILEY * 2: 4}}),
]


def _hours_after_start(hours: int) -> datetime:
    return START + timedelta(hours=hours)


def _random_phrase(rng: random.Random, max_words: int) -> str:
    return " ".join(rng.choices(_WORDS, k=rng.randint(1, max_words)))


def _random_lang_code(rng: random.Random) -> str | None:
    return rng.choice(["en", "en", "en", "no", "nb", "xx", None])


def _make_texts(rng: random.Random) -> list[tuple]:
    lang_text_pairs = [
        (lang, text) for lang in _LANG_CODES for text in _EDGE_CASE_TEXTS
    ] + [("ko", "")]
    lang_text_pairs += [
        (_random_lang_code(rng), _random_phrase(rng, 14)) for _ in range(150)
    ] + [("en", "black cats ran black cats")] * 100
    rng.shuffle(lang_text_pairs)
    rows = []
    for i, (lang, text) in enumerate(lang_text_pairs):
        arrived_at = _hours_after_start(i // 4)
        written_at = arrived_at - rng.choice(_DELAYS) if i % 9 else None
        rows.append((3 * i, rng.choice([1, 1, 2]), lang, text, written_at, arrived_at))
    return rows


def _make_keyed_texts(rng: random.Random) -> list[tuple]:
    keys = list(product([1, 1, 2], [-(2**63), -4, 2**63 - 1, *range(0, 40, 3)]))
    entries = [
        (
            entry_id,
            *rng.choice(keys),
            _random_lang_code(rng),
            rng.choice(_EDGE_CASE_TEXTS),
            _hours_after_start(rng.randrange(3)),
            START,
        )
        for entry_id in range(90)
    ]
    return entries + entries[:10]


def _random_count(rng: random.Random) -> int:
    return rng.choice([0, 1, 3, 5, -2, 2**31 - 1])


def _make_requests(rng: random.Random) -> list[tuple]:
    requests = list(product(["lines", "counts"], ["en", "no", "pt", "EN"], _BODIES))
    requests += [
        ("Lines", "en", "{}"),
        ("stems", "fi", None),
        ("lines", "../en", '{"a":"cats"}'),
        ("lines", "fi", "{"),
    ]
    rng.shuffle(requests)
    rows = [
        (
            request_id,
            *request,
            _hours_after_start(rng.randrange(5)),
            _hours_after_start(200),
        )
        for request_id, request in enumerate(requests)
    ]
    return rows + rows[:30]


def _make_sentences(rng: random.Random) -> list[tuple]:
    tokens = [
        ("cats", "cat"),
        ("leaves", "leaf"),
        ("leaves", "leave"),
        ("black cats", "black cat"),
        ("", ""),
        None,
    ]
    tokens += [
        (None, "cat"),
        ("dogs", None),
        ("studenter", "student"),
        (" padded\x01", "pad"),
        ("uh", "run"),
    ]
    token_lists = [None, [], [None]] + [
        rng.choices(tokens, k=rng.randint(1, 6)) for _ in range(60)
    ]
    rows = [
        (
            sentence_id,
            rng.choice(["en", "en", "no", "nb"]),
            rng.choice(["train", "train", "test", "Test"]),
            sentence_tokens,
        )
        for sentence_id, sentence_tokens in enumerate(token_lists)
    ]
    return [
        *rows,
        (100, "ko", "test", [("word", "lemma")]),
        (101, "en", "test", [("rats", "rat"), ("İ", None)]),
    ]


_rng = random.Random(7)
ROWS = {
    "lexicon": LEXICON,
    "model_catalog": CATALOG,
    "texts": _make_texts(_rng),
    "keyed_texts": _make_keyed_texts(_rng),
    "term_counts": [
        (
            _rng.choice([1, 2]),
            _random_lang_code(_rng),
            _rng.choice(_TERMS),
            _random_count(_rng) if i % 9 else None,
            START,
        )
        for i in range(200)
    ],
    "ngram_counts": [
        (_rng.choice([1, 2, 3]), _random_lang_code(_rng), form, _random_count(_rng))
        for form in [*_TERMS, *_EDGE_CASE_TEXTS, "cats " * 20] * 8
        + [_random_phrase(_rng, 3) for _ in range(100)]
    ],
    "requests": _make_requests(_rng),
    "annotated_sentences": _make_sentences(_rng),
}
