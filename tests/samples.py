"""Small edge-case test inputs. All data, including the corrupted lines, is synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

HEADER = "movieId,title,genres"
START = datetime(2025, 1, 1, tzinfo=UTC)

# Maps each well-formed line to its expected id, title, year and genres.
MOVIE_LINES = {
    "1,Paper Harbor (1995),Adventure|Comedy": (
        1,
        "Paper Harbor",
        "1995",
        ["Adventure", "Comedy"],
    ),
    '2,"Harbor, The (1995)",Drama': (2, "Harbor, The", "1995", ["Drama"]),
    '3,"The ""Paper"" King (2001)",Sci-Fi': (3, "The Paper King", "2001", ["Sci-Fi"]),
    "4,Silent Harbor,(no genres listed)": (
        4,
        "Silent Harbor",
        "0",
        ["(no genres listed)"],
    ),
    "5,Late Train (1999) ,Drama": (5, "Late Train (1999) ", "0", ["Drama"]),
    "6,Station 2049,Drama": (6, "Station 2049", "0", ["Drama"]),
    "7,Depth 20000,Drama": (7, "Depth 20000", "2000", ["Drama"]),
    "8,Saga (2007-2013),Drama": (8, "Saga (2007-2013)", "2013", ["Drama"]),
    "9,Saga (2007-),Drama": (9, "Saga (2007-)", "0", ["Drama"]),
    "10,Zone-1234,Drama": (10, "Zone-1234", "-123", ["Drama"]),
    "11,Old (0999),Drama": (11, "Old (0999)", "999", ["Drama"]),
    "12,Point (0) Blank,Drama": (12, "Point Blank", "0", ["Drama"]),
    "13,Tight(1999),Drama": (13, "Tight(1999)", "1999", ["Drama"]),
    "14,Echo (1999) Echo (1999),Drama": (14, "Echo Echo", "1999", ["Drama"]),
    "15,1984,Drama": (15, "1984", "0", ["Drama"]),
    "16,,Drama": (16, "", "0", ["Drama"]),
    "17,King's Moth-Man R.U.N. (2001),Drama": (
        17,
        "King's Moth-Man R.U.N.",
        "2001",
        ["Drama"],
    ),
    "18,Amélie Café 東京 İzmir (2001),Drama": (
        18,
        "Amélie Café 東京 İzmir",
        "2001",
        ["Drama"],
    ),
    "19,Cold\tWind\fblue\vmoon (2001),Drama": (
        19,
        "Cold\tWind\fblue\vmoon",
        "2001",
        ["Drama"],
    ),
    "20,A (2001),Drama|DRAMA| Drama": (20, "A", "2001", ["Drama", "DRAMA", " Drama"]),
    "21,B (2001),|Comedy||Drama||": (21, "B", "2001", ["", "Comedy", "", "Drama"]),
    "22,C (2001),||": (22, "C", "2001", []),
    "23,D (2001),,extra": (23, "D", "2001", [""]),
    '24,E (2001),"Comedy|Drama"': (24, "E", "2001", ['"Comedy', 'Drama"']),
    "25,Harbor, The (1995),Drama": (25, "Harbor", "0", [" The (1995)"]),
    '26,Say "Yes, Please" (2001),Comedy': (26, "Say Yes, Please", "2001", ["Comedy"]),
    "+01,F (2001),Comedy": (1, "F", "2001", ["Comedy"]),
}

EDGE_CASE_MOVIE_LINES = {
    "-9223372036854775808,Low (+123),A\tB": (-(2**63), "Low (+123)", "123", ["A\tB"]),
    "0009223372036854775807,High (-000),ÉPOPÉE": (
        2**63 - 1,
        "High (-000)",
        "0",
        ["ÉPOPÉE"],
    ),
    '27,Reel 1999🎬,"War, Cold",x,"y,z",,': (
        27,
        "Reel 1999🎬",
        "1999",
        ['"War, Cold"'],
    ),
    "28,Digits (١٩٩٩),Drama ": (28, "Digits (١٩٩٩)", "0", ["Drama "]),
    '29,Back\\"slash, two\\" (1950),\\': (29, "Back\\slash, two\\", "1950", ["\\"]),
}

# Maps each malformed line to its expected rejection reason.
MALFORMED_LINES = {
    "": "blank_line",
    " ": "missing_fields",
    "1": "missing_fields",
    "1,Title (1999)": "missing_fields",
    "1,Title (1999),": "missing_fields",
    "1,Title (1999),,,": "missing_fields",
    '1,"Title (1999),Drama"': "missing_fields",
    "x;Title (1999);Drama": "missing_fields",
    "x1,Title (1999),Drama": "bad_id",
    ",Title (1999),Drama": "bad_id",
    " 1,Title (1999),Drama": "bad_id",
    "1.0,Title (1999),Drama": "bad_id",
    "١,Title (1999),Drama": "bad_id",
    '"1",Title (1999),Drama': "bad_id",
    '1"2,3",Title (1999),Drama': "bad_id",
    "movieid,title,genres": "bad_id",
    "9223372036854775808,Title (1999),Drama": "id_overflow",
    '1,Ti"tle (1999),Drama': "odd_quotes",
    '1,Title (1999),Drama,x"': "odd_quotes",
    'x"': "odd_quotes",
}

_WORDS = [
    "Night",
    "night!",
    "Harbor",
    "Silent",
    "Last",
    "River",
    "Golden",
    "Dragon",
    "of",
    "The",
]
_TITLES = [
    None,
    "",
    " ",
    "The",
    ", A",
    "東京 物語",
    "Nïght Harbör hárbor",
    "Nigh́t Kelvin Kelvin",
    "Harbor, The",
    "THE HARBOR!",
    "Harbour",
    "Harbo",
    "  Harbor, An (a.k.a. Port)  ",
    "Port (a.k.a. Quay)",
    "Quay (a.k.a. The Harbor)",
    "Dock (a.k.a. )",
    "Dock (3D)",
    "Dock (Le Quai)\n",
    'Two\r\nLines, "quoted"',
    "Harbor",
    "Harbor 2",
    "Harbor II: Low Tide 3",
    "Harbor IX",
    "Harbor 10",
    "Harbor 11",
    "Harbor 2 3",
    " 2",
    "Echo echo ECHO echo",
    " ".join(f"word{number}" for number in range(70)),
]
_YEARS = [
    None,
    "0",
    "-201",
    "999",
    "1799",
    "1800",
    "1989",
    "1995",
    "2005",
    "2024",
    "2099",
    "1995 ",
]
_GENRE_LISTS = [
    None,
    [],
    [None],
    [""],
    ["", ""],
    ["Drama"],
    ["Drama", "DRAMA", None, " Drama"],
    ["Comedy", "Drama"],
    ["Drama", "Comedy", "Noir"],
    ["Crime", "Noir", "Neo-Noir"],
    ["Dram", "Comédy", "Драмы"],
    ["Abstract", "Anthology", "Short"],
    ['War, "Cold"', "Tab\tStop"],
    ["(no genres listed)"],
]
_TERMS = {
    "drama": None,
    "comedy": None,
    "crime": None,
    "drame": "drama",
    "драма": "drama",
    "noir": "crime",
    "neo-noir": "noir",
    "rural noir": "neo-noir",
    "abstract": "experimental",
    "experimental": "avant-garde",
    "avant-garde": "experimental",
    "anthology": "anthology",
    "featurette": "short",
}

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RECORD_FIELDS = {
    "title": pa.string(),
    "year": pa.string(),
    "genres": pa.list_(pa.string()),
}
_EXPORT_FIELDS = {
    "file_name": pa.string(),
    "line_no": pa.int64(),
    "provider": pa.string(),
    "value": pa.string(),
}
ARROW_SCHEMAS = {
    "catalog_lines": _EXPORT_FIELDS,
    "prior_catalog_lines": _EXPORT_FIELDS,
    "incoming_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "provider": pa.string(),
        "sent_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
        "value": pa.string(),
    },
    "movies": {"movie_id": pa.int64(), **_RECORD_FIELDS},
    "movie_changes": {
        "change_id": pa.int64(),
        "movie_id": pa.int64(),
        "changed_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
        "is_delete": pa.bool_(),
        **_RECORD_FIELDS,
    },
    "genre_terms": {"term": pa.string(), "broader": pa.string()},
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
}


def write_rows(path, table_name, rows):
    """Write tuples to a single Parquet file using the schema of the named standard table."""
    columns = ARROW_SCHEMAS[table_name]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_tables(output_dir, rows_by_table):
    for table_name, rows in rows_by_table.items():
        write_rows(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)


def generate_edge_case_rows(seed=1):
    """Generate rows for all standard tables, with nulls, duplicates, ties and key skew."""
    rng = random.Random(seed)
    movies = [(_skewed_id(rng, 400), *_random_record(rng)) for _ in range(500)]
    texts = [_random_title(rng) for _ in range(600)]
    return {
        "catalog_lines": _random_export_rows(rng, 500),
        "prior_catalog_lines": _random_export_rows(rng, 150),
        "incoming_lines": _with_duplicates(rng, _deliveries(rng)),
        "movies": _with_duplicates(rng, movies),
        "movie_changes": _with_duplicates(rng, _changes(rng)),
        "genre_terms": list(_TERMS.items()),
        "documents": list(enumerate(texts)),
    }


def _skewed_id(rng, upper_bound):
    return 7 if rng.random() < 1 / 3 else rng.randrange(-5, upper_bound)


def _random_simple_title(rng):
    return " ".join(rng.choices(_WORDS, k=rng.randint(1, 5)))


def _random_title(rng):
    return rng.choice(_TITLES) if rng.random() < 0.45 else _random_simple_title(rng)


def _random_record(rng):
    return _random_title(rng), rng.choice(_YEARS), rng.choice(_GENRE_LISTS)


def _with_duplicates(rng, rows):
    all_rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(all_rows)
    return all_rows


def _lines(rng, count):
    lines = [HEADER, "movieId,name", *MOVIE_LINES, *EDGE_CASE_MOVIE_LINES]
    for _ in range(count):
        title = _random_simple_title(rng)
        if rng.random() < 0.2:
            typo_pos = rng.randrange(len(title))
            title = (
                title[:typo_pos]
                + rng.choice(["", "x", "x" + title[typo_pos]])
                + title[typo_pos + 1 :]
            )
        year = rng.choice(["", " (1995)", " (2005)"])
        genres = rng.choice(["Drama", "Comedy|Drama", "Drama|Comedy", "|"])
        lines.append(f"{_skewed_id(rng, 300)},{title}{year},{genres}")
    return lines


def _random_export_rows(rng, count):
    providers = [None, "", "unknown", "acme", "ACME", "01", "1", "a/b=c", "Größe"]
    return [
        (rng.choice(["b.csv", "B.csv", "é.csv"]), line_no, rng.choice(providers), line)
        for line_no, line in enumerate(_lines(rng, count), start=1)
    ]


def _deliveries(rng):
    delays = [timedelta(hours=hours) for hours in (-3, 0, 24, 24.0001, 300)]
    rows = [(-1, "headers.csv", None, None, START, HEADER)]
    for line_id, line in enumerate([*_lines(rng, 500), *MALFORMED_LINES, None]):
        received_at = START + timedelta(hours=6 * rng.randrange(40))
        sent_at = None if rng.random() < 0.1 else received_at - rng.choice(delays)
        provider = rng.choice([None, "acme", "zenith"])
        rows.append(
            (
                line_id,
                f"{_skewed_id(rng, 60)}.csv",
                provider,
                sent_at,
                received_at,
                line,
            )
        )
    return rows


def _changes(rng):
    records = [
        (None, None, None),
        ("Night", "1995", [None]),
        *(_random_record(rng) for _ in range(4)),
    ]
    return [
        (
            change_id,
            _skewed_id(rng, 450),
            START
            + timedelta(
                days=rng.choice([0, 1, 2, 5, 9]), hours=rng.choice([0, 12, 23])
            ),
            START + timedelta(days=rng.randrange(10, 20)),
            rng.random() < 0.2,
            *rng.choice(records),
        )
        for change_id in range(300)
    ]
