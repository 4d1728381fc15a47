"""A small edge-case dataset. All text, including the malformed records, is synthetic."""

import codecs
import json
import random
from datetime import datetime, timedelta

from tests.support.tables import write_rows

START_TIME = datetime(2025, 3, 3)
WORDS = (
    "tide lamp oak ferry salt moss kiln reed Tide café café волна 😀 ｚ x.y".split()
)
BOILERPLATE_NOTICE = (
    "no part of this made up notice may be used twice without a second notice"
)
ENTITY_NAMES = {
    "PERSON": ["Ames", "Nora", "Quill", "Ödön", "Vane"],
    "LOCATION": ["Perth", "Lowick", "Vane"],
    "ORGANIZATION": ["Borel", "Kestrel", "ACME"],
}
CATCHPHRASES = [
    "Lease",
    "lease!",
    "costs order",
    "Costs - order",
    "ap\npeal",
    "tort",
    "--",
    "lien",
]


def timestamp_at(days=0, **kwargs):
    """Return the timestamp at the given offset from the start of the four-week period."""
    return START_TIME + timedelta(days, **kwargs)


def make_case_xml(name="", catchphrases=(), sentences=()):
    """Build a well-formed case XML document."""
    phrases = "".join(f"<catchphrase>{text}</catchphrase>" for text in catchphrases)
    body = "".join(f'<sentence id="s">{text}</sentence>' for text in sentences)
    return (
        f"<case><name>{name}</name><AustLII>http://cases.example/\n{len(name)}</AustLII>"
        f"<catchphrases>{phrases}</catchphrases><sentences>{body}</sentences></case>"
    )


def make_tagger_response(*sentences):
    """Build a JSON tagger response from sentences given as ``(token, tag)`` pairs."""
    tokens = [
        [{"originalText": text, "ner": tag} for text, tag in pairs]
        for pairs in sentences
    ]
    return json.dumps({"sentences": [{"tokens": items} for items in tokens]})


def corpus_lines(rng):
    def generate_text(length):
        return " ".join(rng.choices(WORDS, range(len(WORDS), 0, -1), k=length))

    original = [generate_text(12) for _ in range(6)]
    files = {
        "a.txt": original,
        "data.txt": original[::-1] + original[:1],
        "a copy+%20[1].txt": original,
        "edited é.txt": original[:5] + [generate_text(12)],
        "half.txt": ["h1 h2 h3 h4 h5"],
        "whole.txt": ["h1 h2 h3 h4 h5 h6"],
        "blank.txt": [None, "", " \t\f ", "\r\n", "one", "too short here"],
        "spaces.txt": ["a \t a\fa  a a a a", "a\x0ba a\xa0a a a a\x85a a a"] * 3,
        "breaks.txt": [
            f"oak\n\n{BOILERPLATE_NOTICE}\r\ntide lamp\roak tide lamp oak {BOILERPLATE_NOTICE}\n"
        ]
        * 2,
        "stutter.txt": [" ".join(["la"] * 45), " ".join(["to", "fro"] * 20)],
        "hot.txt": [generate_text(rng.randint(1, 14)) for _ in range(150)],
    }
    for i in range(9):
        files[f"noticed{i}.txt"] = [
            f"{generate_text(i % 3)} {BOILERPLATE_NOTICE} {generate_text(i % 4)}"
        ]
    timestamps = [
        None,
        timestamp_at(21),
        timestamp_at(21, microseconds=-1),
        timestamp_at(6, hours=23),
        timestamp_at(7),
        timestamp_at(9),
        timestamp_at(15),
        timestamp_at(42),
    ]
    lines = [(source, text) for source, texts in files.items() for text in texts]
    return [
        (i, source, rng.choice(timestamps), text)
        for i, (source, text) in enumerate(lines)
    ]


def request_log(rng):
    sizes = "+6KB 007KB 2048MB -0B 4096 8K 3GB 12kb 2.5MB - B KB 1KMB ١٢B +-1B".split()
    sizes += [
        " 5B",
        "5B ",
        "5 B",
        "5B\n",
        "",
        "0" * 30 + "1B",
        f"{2**63}B",
        f"{2**43}MB",
    ]
    lines = [f"http://odd.example,/x,GET,{size}" for size in sizes]
    lines += [
        None,
        "",
        ",,,",
        ",,,1B",
        "a,b,c",
        'u,"/a,b",GET,1B',
        "url,endpoint,method,size",
    ]
    lines += [f"u,/small?{size},PUT,{size}B,extra,fields" for size in (1, 1, 3)]
    lines += [f"U ,?q,,{size}B" for size in (-3, -4)]
    lines += [
        f"huge,/h,GET,{size}" for size in ("0B", "8192MB", f"{2**60}B", f"{2**60 - 1}B")
    ]
    lines += [f"top,/t,GET,{2**63 - 1}B", f"bottom,/t,GET,-{2**43}MB"]
    lines += ["edge,/e,GET,0B"] * 9 + ["edge,/e,GET,10B"]
    lines += ["spike,/s,GET,1023B"] * 30 + ["spike,/s,POST,9MB"]
    for _ in range(400):
        url = rng.choice(["hot", "hot", "hot", "host10", "host2"])
        size = f"{rng.randint(0, 40)}{rng.choice(['B', 'KB', 'MB'])}"
        endpoint = f"/p{rng.randint(0, 7)}?id={rng.randint(0, 3)}"
        lines.append(f"{url},{endpoint},{rng.choice(['GET', 'POST'])},{size}")

    rows = []
    for line_id, line in enumerate(lines):
        received_at = timestamp_at(
            rng.choice([0, 6, 7, 14, 21]), minutes=30 * rng.randint(0, 9)
        )
        delay = rng.choice([None, 0, 0, 0, 0.001, -300, 3600, 3600.000001, 9 * 86400])
        logged_at = None if delay is None else received_at - timedelta(seconds=delay)
        rows.append((line_id, f"log{line_id % 2}", received_at, logged_at, line))
    return rows + rows[:12] + rows[-20:]


def _generate_random_case(rng, name):
    """Return a random case XML document and its entities as ``(token, tag)`` pairs."""
    entities = [
        (rng.choice(names), tag)
        for tag, names in ENTITY_NAMES.items()
        for _ in range(2)
    ]
    entities = rng.sample(entities, rng.randint(0, 5))
    sentences = [
        " "
        + " ".join(
            rng.choices(WORDS + [text for text, _ in entities], k=rng.randint(1, 9))
        )
        for _ in range(rng.randint(0, 4))
    ]
    return (
        make_case_xml(name, rng.choices(CATCHPHRASES, k=rng.randint(0, 7)), sentences),
        entities,
    )


EDGE_CASE_FILES = [
    ("c1.xml", make_case_xml("Ames v Borel", ["appeal by Ames"], ["Nora sued."])),
    (
        "c1_xml",
        make_case_xml(
            'Rival\t"one"\n\\\u2028',
            ["tide tide", ""],
            ["tide tide tide. Lamp-oak, TIDE", "ΟΔΟΣ İz", ' "It" was\nlost\\'],
        ),
    ),
    ("c1~xml", "<case><name>greatest name, but malformed</case>"),
    ("c1-xml", make_case_xml("Least")),
    ("c1.xml.bak", make_case_xml("Backup")),
    ("C2.XML", make_case_xml("Skipped")),
    ("notes.txt", None),
    (
        "xml",
        "<other><name>a</name><Name>b</Name><x><name>c</name></x><name> d </name></other>",
    ),
    (
        "inline.xml",
        make_case_xml(
            "&#233;&amp;", ["a<!--b-->c"], ["<b>b<i>c</i></b><![CDATA[<&]]>\r\n"]
        ),
    ),
    (
        "two.xml",
        "<c>"
        + "<sentences><sentence/><sentence>oak</sentence></sentences>" * 2
        + "</c>",
    ),
    (
        "é.xml",
        '<?xml version="1.0" encoding="ISO-8859-1"?><case><name>Zoë</name></case>',
    ),
    ("bare.xml", "<case/>"),
    ("null.xml", None),
    ("empty.xml", ""),
    ("plain.xml", "just text"),
    ("amp.xml", make_case_xml("a & b")),
    ("entity.xml", make_case_xml("&eacute;")),
    ("attribute.xml", "<case id=1></case>"),
    ("trailing.xml", "<case/> and more"),
    (
        "far.xml",
        make_case_xml("", [], ["kiln 1 2 3 4 5 6 7 8 reed 1 2 3 4 5 6 7 8 9 moss"]),
    ),
    *[
        (f"copy{i}.xml", make_case_xml("Copy", ["lien"], ["rare quoted words " * 2]))
        for i in range(3)
    ],
    (
        "near copy.xml",
        make_case_xml("Copy", ["lien"], ["rare quoted words " * 2 + "oak"]),
    ),
]

EDGE_CASE_RESPONSES = [
    None,
    "",
    "tagger busy",
    '{"error": "timed out"}',
    '{"sentences": []}',
    '{"sentences": null}',
    '{"sentences": "[]"}',
    '[{"sentences": []}]',
    "{'sentences': []}",
    make_tagger_response([("Cut", "PERSON")])[:-1],
    make_tagger_response([("Trailing", "PERSON")]) + " x",
    '{"sentences":[{}, null, {"tokens":null}, {"tokens":[{"ner":"PERSON"}, {}, null]}], "x":1}',
    '{"sentences":["", {"tokens":[{"originalText":"After", "ner":"PERSON"}]}]}',
    '{"x":1, "x":2, "sentences":[]}',
    '{"sentences":[]}, {}',
    make_tagger_response(
        [
            ('"', "PERSON"),
            ('"Nora"', "I-PERSON"),
            ("Ames", "B-PERSON"),
            ("Vane", "PERSON"),
        ]
    ),
    make_tagger_response(
        [
            ("Vane", "ORGANIZATION|LOCATION"),
            ("Perth", "CITY"),
            ("x", "person"),
            ("y", None),
        ]
    ),
]


def build_case_tables(rng):
    files, updates, responses = [], [], []

    def add_responses(file_id, timestamp, entities):
        responses.append(
            (
                file_id,
                "sentences",
                timestamp,
                make_tagger_response([("the", "O"), *entities]),
            )
        )
        for _ in range(rng.randint(0, 2)):
            field = rng.choice(
                ["catchphrases", "catchphrases", "sentences", "Sentences"]
            )
            delay = timedelta(seconds=rng.choice([-1, 0, 5, 3600, 3600.000001]))
            responses.append(
                (file_id, field, timestamp + delay, rng.choice(EDGE_CASE_RESPONSES))
            )

    for name, content in EDGE_CASE_FILES:
        files.append((len(files), name, timestamp_at(30), content))
    for body in EDGE_CASE_RESPONSES:
        responses.append((1, "catchphrases", timestamp_at(0), body))
    for i in range(40):
        content, entities = _generate_random_case(rng, f"Re Matter {i}")
        chain_entities = (
            [(f"Link{i // 2 + offset}", "PERSON") for offset in (0, 1)]
            if i < 16
            else []
        )
        add_responses(len(files), timestamp_at(0), entities + chain_entities)
        files.append((len(files), f"m{i}.xml", timestamp_at(-1), content))

    for i in range(45):
        content, entities = _generate_random_case(rng, "Revised")
        content = rng.choice([content, make_case_xml("Same")] * 2 + ["<case>", None])
        name = rng.choice(
            ["m1.xml", "m1.xml", "m1_xml", f"m{i}.xml", "new.xml", "m2.txt"]
        )
        received_at = timestamp_at(minutes=50 * i)
        updates.append(
            (1000 + i, name, timestamp_at(rng.randint(-3, 3)), received_at, content)
        )
        if i % 7:
            delay = timedelta(seconds=rng.choice([0, 9, 9, 4000]))
            add_responses(1000 + i, received_at + delay, entities)
    updates.append(
        (2000, "bare.xml", timestamp_at(0), timestamp_at(3), "<case></case>")
    )
    return files, updates + updates[::6], [(i, *row) for i, row in enumerate(responses)]


def case_archive():
    def make_xml_with_encoding(encoding, name="Zoë"):
        return f"<?xml version='1.0' encoding={encoding}?>" + make_case_xml(
            name, [], ["a\r\nb", " "]
        )

    files = [
        make_xml_with_encoding('"ISO-8859-1"').encode("latin-1"),
        make_xml_with_encoding("'iso-8859-1'").encode("utf-8"),
        make_xml_with_encoding('"UTF-8"').encode("latin-1"),
        make_xml_with_encoding('"US-ASCII"', "Zo&#235;").encode("ascii"),
        make_xml_with_encoding('"us-ascii"').encode("latin-1"),
        make_xml_with_encoding('"x-unknown"', "Zoe").encode("ascii"),
        make_xml_with_encoding('"UTF-16"').encode("utf-8"),
        codecs.BOM_UTF8 + make_xml_with_encoding('"ISO-8859-1"').encode("utf-8"),
        codecs.BOM_UTF16_LE + make_xml_with_encoding('"UTF-16"').encode("utf-16-le"),
        codecs.BOM_UTF16_BE + make_case_xml("Zoë 😀").encode("utf-16-be"),
        codecs.BOM_UTF16_BE + make_case_xml("Zoë").encode("utf-16-be")[:-1],
        make_case_xml("Zoë").encode("utf-8"),
        make_case_xml('encoding="ISO-8859-1" ë').encode("latin-1"),
        b"<case>",
        b"",
        None,
    ]
    return [
        (archive_id, f"old{archive_id}.xml", raw_bytes)
        for archive_id, raw_bytes in enumerate(files)
    ]


GAZETTEER = [
    ("Ames", "PERSON"),
    ("Ames", "PERSON"),
    ("Vane", "ORGANIZATION"),
    ("Vane", "B-LOCATION"),
    ("Perth", "CITY"),
    ("Borel", "ORGANIZATION|LOCATION"),
    ("Tide", "person"),
    ("oak", "LOCATION"),
    ("Nora ", "PERSON"),
    ("Quill", None),
    ("", "PERSON"),
    (None, "PERSON"),
]

ENTITY_MODEL = [
    ("word", "Nora", "B-PERSON", 5),
    ("word", "Nora", "B-PERSON", 5),
    ("word", "Nora", "TITLE", 6),
    ("initial", "V", "B-PERSON", 2),
    ("tag_before", "B-PERSON", "I-PERSON", 1),
    ("ending", "rth", "B-LOCATION", 3),
    ("before", "", "O", 2),
    ("after", "oak", "B-ORGANIZATION", 3),
    ("word", "tide", "B-ORGANIZATION", -3),
    ("shape", "tide", "B-PERSON", 99),
]

QUERY_TEXTS = {
    "any": ["TIDE tide kiln", "ames", "Rival οδος", "nowhere", "?!", None],
    "all": ["tide oak", "vane matter", "oak nowhere", "m1", ""],
    "phrase": [
        "tide tide",
        "tide lamp oak",
        "Lamp, oak!",
        "la la la",
        "oak",
        BOILERPLATE_NOTICE,
        " ",
        None,
    ],
    "near": [
        "reed kiln",
        "reed moss",
        "oak tide lamp tide",
        "salt",
        " ".join("123456789ab"),
    ],
    "fuzzy": [
        "tied",
        "tid",
        "ox",
        "x",
        "kestrl",
        "kesrtel",
        "apeals lamb",
        "волны",
        "m11",
        None,
    ],
    "prefix": ["m", "oak CO", "appe", "café", "cafe", "zz", "-", None],
    "query": [
        "+tide -oak kiln",
        "+person:Vane  name:matter oak oak",
        "-oak",
        "+title:re oak",
        "+ oak/kiln name:",
        ":oak +-salt",
        "sentences:oak:kiln -:x",
        None,
    ],
    "ANY": ["tide"],
    None: ["tide"],
}
FIELD_CHOICES = [
    None,
    [],
    ["sentences"],
    ["person", "person", None, "name", "Id"],
    ["title"],
]


def saved_searches():
    queries = [
        (query_type, text)
        for query_type, texts in QUERY_TEXTS.items()
        for text in texts
    ]
    searches = [(*query, fields) for query in queries for fields in FIELD_CHOICES]
    return [(search_id, *search) for search_id, search in enumerate(searches)]


def write_tables(data_dir):
    """Write all tables to ``data_dir``, using a fixed seed so the data is reproducible."""
    rng = random.Random(7)
    lines = corpus_lines(rng)
    files, updates, responses = build_case_tables(rng)
    tables = {
        "corpus_lines": lines,
        "documents": [
            (
                i,
                text,
                "xx",
                None if source == "stutter.txt" or i % 4 == 0 else source,
                0,
            )
            for i, source, _, text in lines
        ],
        "request_log": request_log(rng),
        "case_files": files,
        "case_updates": updates,
        "tagger_responses": responses,
        "case_archive": case_archive(),
        "gazetteer": GAZETTEER,
        "entity_model": ENTITY_MODEL,
        "saved_searches": saved_searches(),
    }
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
