"""Synthetic input tables for the tests.

All names, numbers and text are fictitious, and many values are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "time": pa.timestamp("us"),
    "strings": pa.list_(pa.string()),
}
_AWARD_FIELDS = """
    uid:string modification_id:int objet:string montant:{number} codeCPV:string nature:string
    procedure:string dureeMois:double dureeRestanteMois:{number} offresRecues:bigint
    dateNotification:string acheteur_id:string acheteur_nom:string acheteur_categorie:string
    acheteur_departement_code:string acheteur_departement_nom:string acheteur_region_nom:string
    titulaire_id:string titulaire_nom:string titulaire_categorie:string
    titulaire_departement_nom:string donneesActuelles:boolean
"""
_SCHEMA_SPECS = {
    "awards_raw": f"""row_no:bigint {_AWARD_FIELDS.format(number="double")} datePublicationDonnees:date
        idAccordCadre:string tauxAvance:double marcheInnovant:boolean""",
    "awards_prior": """row_no:bigint uid:string modification_id:int donneesActuelles:boolean
        objet:string montant:double codeCPV:string nature:string dureeRestanteMois:double
        dateNotification:date acheteur_nom:string acheteur_departement_nom:string
        titulaire_categorie:string portail:string""",
    "awards_feed": "message_id:bigint published_at:time delivered_at:time"
    + _AWARD_FIELDS.format(number="string"),
    "awards_csv": "row_no:bigint csv_text:string",
    "firms": "siret:string firm_name:string naf_code:string size_class:string department:string",
    "naf_cpv": "naf_code:string cpv_code:string probability:double",
    "saved_searches": """search_id:bigint keyword:string departments:strings max_months:int
        min_amount:double""",
    "sector_labels": "label_id:bigint objet:string sector:string labeled_on:date",
    "model_replies": "reply_id:bigint run_no:int cue:string reply:string",
}
SCHEMAS = {
    table: pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in (f.split(":") for f in spec.split())
    )
    for table, spec in _SCHEMA_SPECS.items()
}

DESCRIPTIONS = [
    None,
    "",
    " \t ",
    "<p></p>",
    "Nettoyage des locaux",
    "  NETTOYAGE\xa0des\r\nlocaux du siège ",
    "Nettoyage des locaux de l'école",
    "Travaux<br\n/>de voirie de l'E\N{COMBINING ACUTE ACCENT}COLE",
    "travaux de voirie, lot 2 : trottoirs",
    'Écrans 27", "informatique" \\ réseau',
    "a < 5 et b > 3 &amp; c <> d <",
    "Information\x1fet formation\N{ZERO WIDTH SPACE} des agents",
    "📌 Restauration de 40 m² d'ofﬁce…",
    "Maintenance " + "et entretien " * 400 + "puis nettoyage",
]
AMOUNTS = [
    None,
    NAN,
    -5.0,
    0.0,
    -0.0,
    0.5,
    1.0,
    2.5,
    1e4,
    1e4,
    5e4,
    5e4,
    61234.5,
    2.5e6,
    1e9,
    1e11,
]
AMOUNT_TEXTS = [
    *(
        None,
        "",
        "NC",
        "NaN",
        "Infinity",
        "1e999",
        "12,5",
        "12 500",
        "12d",
        "0x1p3",
        "5\n",
        ".",
    ),
    *("+3", ".5", "5.", " 1.2e+04 ", "-1", "1e9", "1e10", "50000", "50000", "61234.56"),
]
MONTHS_LEFT = [
    None,
    NAN,
    -3.0,
    -3.0,
    0.0,
    0.0,
    0.4,
    2.5,
    2.5,
    6.0,
    9.0,
    12.0,
    12.1,
    30.0,
]
MONTHS_LEFT_TEXTS = [
    None,
    "",
    "NaN",
    "3,5",
    "0",
    "-2",
    "+3",
    " 6 ",
    "0.5",
    "12",
    "12.5",
]
DURATIONS = [
    None,
    NAN,
    -1.0,
    0.0,
    0.5,
    11.9,
    12.0,
    12.0,
    12.0,
    12.9,
    13.0,
    24.0,
    1200.0,
    1e12,
]
AWARD_DATES = [
    *(
        None,
        "",
        "inconnue",
        "2024-02-30",
        "2024-05",
        "2024-5-1",
        "05/01/2024",
        " 2024-01-05",
    ),
    *(
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "1899-12-31",
        "1900-01-01",
        "1970-01-01 00:00:00",
    ),
    *("2021-01-31", "2022-01-31", "2023-01-31", "2024-01-31", "2025-01-31T08:00") * 3,
    *(
        "2023-01-21",
        "2023-02-10",
        "2024-02-29",
        "2024-07-29",
        "2024-07-30",
        "2026-03-01",
    ),
]
DATES = [
    None,
    date(1899, 12, 31),
    date(1970, 1, 1),
    date(2024, 1, 31),
    date(2024, 3, 2),
]
CPV_CODES = [None, "", "INCONNU", "9", "909", " 90910000", "72000000-5"] + [
    "90910000",
    "45233120",
] * 5
CONTRACT_TYPES = [
    None,
    "",
    "MARCHE",
    " Marché\xa0",
    "accord\xa0cadre",
    "Accord  cadre",
    "DÉLÉGATION X",
]
DEPARTMENTS = [
    None,
    "",
    "*",
    "Aubrelle",
    "Aubrelle",
    "Aubrelle",
    "Élorne",
    "Zirvane",
    "aubrelle",
]
BUYER_NAMES = [
    None,
    "",
    "...",
    "Ville d'Ys",
    "VILLE D YS",
    "Région Y",
    "REGION-Y",
    "Hôpital Z",
]
COMPANY_SIZES = [None, "PME", "PME", "ETI", "GE", "pme"]
FLAGS = [None, False, True, True, True, True]
VERSIONS = [None, -1, 0, 0, 0, 1, 2, 7, 5000, 2**31 - 1]
ACTIVITIES = ["81.21Z", "8121z", "42.11Z", "62.01Z"]
KEYWORDS = [
    None,
    "",
    " ",
    "nettoyage",
    " NETTOYAGE ",
    "école",
    "ecole",
    "^travaux|lot [1-3]",
]
KEYWORDS += ["maintenance(.|\\n)*nettoyage"]
INVALID_KEYWORDS = ["*formation", "[voirie", "nettoyage ("]
LLM_RESPONSES = [
    (1, "nettoyage", '```json\n{"sector": "proprete"}\n```'),
    (1, "voirie", '{"sector": "voi'),
    (1, "formation", None),
    (1, "", '{"sector": null}'),
    (2, "nettoyage", '{"sector": "sante"}'),
    (2, "voirie", '{"sector": "voirie"}'),
    (2, "", '{"sector": "astrology"}'),
]
CSV_RECORDS = [
    None,
    "",
    ",,,,,,,,,,",
    '"","","","","","","","","","",""',
    "A,true,Nettoyage,1200.5,90910000,MARCHE, 6 ,2024-01-10,Ville X,Aubrelle,PME",
    'B,"FALSE"," a, ""b""\r\nc \\","12,5",,,12d,,  Ville  ,#,\\',
    'C,True,"' + 'long ""text"", ' * 3000 + '",1e999,,,NaN,,,,',
    "D,yes,x,1,2,3,4,5,6,7,8",
    "E, true,x,1,2,3,4,5,6,7,8",
    'F,true,27" screen,1,2,3,4,5,6,7,8',
    'G,true,"cut off,1,2,3,4,5,6,7,8',
    'H,true,"a"b,1,2,3,4,5,6,7,8',
    "I,true,x,1,2,3,4,5,6,7,8\n",
    "J,true,x,1,2,3,4,5,6,7,8,",
    "K,true,x,1,2,3,4,5,6,7",
    "L;true;x;1;2;3;4;5;6;7;8",
]


def write_table(
    path: Path, table_name: str, records: list[dict], parts: int = 1
) -> str:
    """Write records with the table's schema to one Parquet file, or round-robin to part files."""
    path.parent.mkdir(parents=True, exist_ok=True)
    if parts == 1:
        pq.write_table(pa.Table.from_pylist(records, SCHEMAS[table_name]), path)
    else:
        for part in range(parts):
            write_table(path / f"part-{part}.parquet", table_name, records[part::parts])
    return str(path)


def numbered(records: list[dict], key: str = "row_no") -> list[dict]:
    """Add a 1-based row number under `key` to each record, preserving any existing value."""
    return [
        {key: row_number} | record for row_number, record in enumerate(records, start=1)
    ]


def make_award(uid: str | None, **overrides) -> dict:
    """Build an initial award record flagged as current. Unspecified columns load as null."""
    return {"uid": uid, "donneesActuelles": True, "modification_id": 0} | overrides


def make_dataframe(spark, records: list[dict], table_name: str = "awards_raw"):
    """Create a DataFrame with the table's schema, defaulting the first column to the row number."""
    schema = SCHEMAS[table_name]
    return spark.createDataFrame(
        pa.Table.from_pylist(numbered(records, schema.names[0]), schema)
    )


def _key(rng: random.Random, prefix: str, cardinality: int) -> str | None:
    """Sample null, blank or one of `cardinality` keys; about a third of samples hit the first key."""
    random_value = rng.random()
    if random_value < 0.04:
        return None if random_value < 0.03 else ""
    return f"{prefix}{0 if random_value < 0.37 else rng.randrange(cardinality)}"


def _generate_edge_case_award(rng: random.Random) -> dict:
    value_pools = {
        "modification_id": VERSIONS,
        "objet": DESCRIPTIONS,
        "montant": AMOUNTS,
        "codeCPV": CPV_CODES,
        "nature": CONTRACT_TYPES,
        "procedure": [None, "Procédure adaptée", "PROCEDURE ADAPTEE"],
        "dureeMois": DURATIONS,
        "dureeRestanteMois": MONTHS_LEFT,
        "offresRecues": [None, -1, 0, 1, 999],
        "dateNotification": AWARD_DATES,
        "acheteur_nom": BUYER_NAMES,
        "acheteur_categorie": [None, "Commune", "État"],
        "acheteur_departement_code": [None, *map(str, range(90))],
        "acheteur_departement_nom": DEPARTMENTS,
        "acheteur_region_nom": [None, "Nord", "Sud"],
        "titulaire_nom": [None, "Alpha", "alpha", "Élan"],
        "titulaire_categorie": COMPANY_SIZES,
        "titulaire_departement_nom": DEPARTMENTS,
        "donneesActuelles": FLAGS,
        "datePublicationDonnees": DATES,
        "tauxAvance": [None, NAN, NAN, None, None, None, 0.0, -0.0],
    }
    key_prefixes = {
        "uid": "M",
        "idAccordCadre": "M",
        "acheteur_id": "A",
        "titulaire_id": "T",
    }
    cardinalities = {"M": 700, "A": 40, "T": 400}
    return {name: rng.choice(pool) for name, pool in value_pools.items()} | {
        name: _key(rng, prefix, cardinalities[prefix])
        for name, prefix in key_prefixes.items()
    }


def _generate_edge_case_prior(rng: random.Random, raw_awards: list[dict]) -> list[dict]:
    prior_awards = [
        row if rng.random() < 0.7 else _generate_edge_case_award(rng)
        for row in raw_awards
    ]
    return [row | {"dateNotification": rng.choice(DATES)} for row in prior_awards]


def _generate_edge_case_feed(rng: random.Random) -> list[dict]:
    messages = []
    for _ in range(600):
        published_at = datetime(2026, 9, 15) + timedelta(hours=rng.randrange(96))
        delay = rng.choice([timedelta(0), timedelta(1), timedelta(1, 1), timedelta(12)])
        feed_fields = {
            "published_at": rng.choice([None, *[published_at] * 9]),
            "delivered_at": published_at + delay,
            "montant": rng.choice(AMOUNT_TEXTS),
            "dureeRestanteMois": rng.choice(MONTHS_LEFT_TEXTS),
        }
        messages.append(_generate_edge_case_award(rng) | feed_fields)
    messages = numbered(messages, "message_id")
    return messages + rng.choices(messages, k=60) + [messages[0]] * 200


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables, shuffled, with nulls, ties, duplicates, boundary values and skew."""
    rng = random.Random(seed)

    def sample_records(count: int, **value_pools: list) -> list[dict]:
        return [
            {name: rng.choice(pool) for name, pool in value_pools.items()}
            for _ in range(count)
        ]

    raw_awards = [_generate_edge_case_award(rng) for _ in range(1500)]
    raw_awards += rng.choices(raw_awards, k=30) + [
        row | {"uid": f"D{i}"} for i, row in enumerate(raw_awards[:60])
    ]
    firms = sample_records(
        300,
        firm_name=[None, "Alpha", "Beta"],
        naf_code=[None, "00.00X", *ACTIVITIES],
        size_class=COMPANY_SIZES,
        department=DEPARTMENTS,
    )
    searches = sample_records(
        80,
        keyword=KEYWORDS + INVALID_KEYWORDS,
        departments=[
            None,
            [],
            [],
            [None],
            ["*"],
            ["Aubrelle", "Aubrelle", None],
            ["", "Élorne"],
        ],
        max_months=[None, 1, 6, 12],
        min_amount=[None, NAN, -1.0, 0.0, 1e4],
    )
    labels = sample_records(
        120,
        objet=DESCRIPTIONS,
        sector=[None, "proprete", "voirie", "formation"],
        labeled_on=[None, date(2026, 6, 30), date(2026, 7, 1)],
    )
    tables = {
        "awards_raw": numbered(raw_awards),
        "awards_prior": numbered(_generate_edge_case_prior(rng, raw_awards)),
        "awards_feed": _generate_edge_case_feed(rng),
        "awards_csv": numbered([{"csv_text": text} for text in CSV_RECORDS * 2]),
        "firms": [{"siret": f"T{index}"} | firm for index, firm in enumerate(firms)],
        "naf_cpv": sample_records(
            24,
            naf_code=ACTIVITIES,
            cpv_code=["90910000", "45233120", "72000000"],
            probability=[None, NAN, 0.0, 0.2, 0.2, 0.5],
        ),
        "saved_searches": numbered(searches, "search_id"),
        "sector_labels": numbered(labels, "label_id"),
        "model_replies": numbered(
            [
                {"run_no": run, "cue": cue, "reply": reply}
                for run, cue, reply in LLM_RESPONSES
            ],
            "reply_id",
        ),
    }
    return {name: rng.sample(records, len(records)) for name, records in tables.items()}


def write_tables(data_dir: Path, tables: dict[str, list[dict]], parts: int = 1) -> Path:
    """Write all input tables to `data_dir`. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []), parts)
    return data_dir
