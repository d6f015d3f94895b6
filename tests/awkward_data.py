"""Generate a small synthetic test dataset dominated by edge-case values and hot keys.

Values are sampled from short lists, so duplicate keys and timestamp ties are common. The text is
deliberately corrupted. It avoids the few letters whose case DuckDB maps differently from the
Unicode standard; the tests of the text functions cover those.
"""

import csv
import io
import json
import math
from pathlib import Path
from random import Random

from tallyloom.schemas import PATCHABLE_FIELDS, RULE_FIELDS, STATEMENT_FIELDS
from tests.support import (
    HEADER,
    timestamp_at,
    line,
    rule,
    make_statement_file,
    write_tables,
)

CREDIT_CARD = "cartão de crédito"
AMOUNTS = (
    "10.00;10,0;-10;0;-0,00;R$ 1 084,20;-R$ 5,00;1e3;.5;7.;+3;1e300;2.480,10;R$ -12,480.10;"
    "1.234.567,89;1,234;nan;inf;2e999;2_500;7d;(3.00);r$5;;R$;١٢;R $4;R$\t4;amount"
).split(";")
DATES = (
    "2024-01-15;15-01-2024;2024-01-16;2024-03-15;2024-03-16;2024-02-30;2024-13-01;2024-03;15-01-24;"
    "15/01/2024;;2024- 2 -01;1-+3-2024;0000-00-00;2024-1-5;abcd-x-y;2024-01-15 10:00;9999-12-31"
).split(";")
DESCRIPTIONS = [
    "PADARIA SOLNASCENTE",
    "Padaria Solnascente",
    "PADARIA  SOLNASCENTE",
    "PΑDΑRIA SОLNASCENTE",
    "PADARIA SOLNACENTE",
    "PADARIA SOLMACENTE 12",
    "PADARIA SOLMACENTES",
    "POSTO LUAR",
    "POSTO LUAS",
    "CAFÉ 🛒 DO PORTO",
    "CAFE\u0301 DO PORTO",
    "100% .* p_sto",
    "",
    "12345",
    "x",
    "NULL",
    'BAR "DA ESQUINA" | CAIXA 2',
    "LOJA C\\C\nNO EXTERIOR",
    "ajuste reconciliation_difference",
    "RΕCΟNCILIATION_DIFFERENCE",
    "FEIRA " + "longa " * 400 + "do porto",
]
PATTERNS = [
    None,
    *";padaria sol;PADARIA SOL;Padaria Solnas;solnas;aria ;nas;posto luar;café;🛒;%;.*".split(
        ";"
    ),
    *"p_sto;do porto;DO PORTO;caixa 2;esquina;c\\c;padaria solnascentes;posto luaz".split(
        ";"
    ),
    "feira longa",
]
INSTALLMENTS = (
    "1/1;1/1;;1/3;2/3;03/03;2/12;7/12;0/4;4/x;1/3/6;2 de 6;5/4;-30/2; 2 /3".split(";")
)
CATEGORIES = [
    None,
    "",
    "outros",
    "Outros",
    "Mercado",
    "Viagem",
    "Saúde",
    "Transporte",
    "Água ",
]
SUBCATEGORIES = [
    None,
    "",
    "others",
    "\xa0OTHERS\t",
    " ",
    "Supermercado",
    "Pedágio",
    "Consulta",
]
PERIODS = [
    None,
    "01-24",
    "13-2024",
    "11-2023",
    "12-2023",
    "01-2024",
    "02-2024",
    "06-2024",
    "11-2024",
]
VALUES = [
    10.0,
    10.0,
    10.0,
    -10.0,
    0.0,
    -0.0,
    1.005,
    50.0,
    50.01,
    1e15,
    math.nan,
    math.inf,
    -math.inf,
]
PADDING = ["", "", "", "", " ", "\t", "\xa0", "\u2003 ", "\x1c"]
BROKEN_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '"text"',
    '{"category": "cut',
    '{"CATEGORY": "x"}',
]


def _random_statement_fields(rng: Random) -> dict:
    pick = rng.choice
    fields = {
        "amount": pick(AMOUNTS),
        "date": pick(DATES),
        "description": pick(DESCRIPTIONS),
        "installments": pick(INSTALLMENTS),
        "category": pick(["", "outros", "Lazer"]),
        "bank": pick(["z9banco", "CAIXA D'ÁGUA", "pag-teste", ""]),
        "doc_type": pick(
            [
                "Bank Statement",
                "CREDIT card statement",
                CREDIT_CARD,
                CREDIT_CARD.upper(),
                "",
            ]
        ),
        "owner": pick(["ana-maria exemplo", "RUI\xa0TESTE", "d'ála\tzu", ""]),
        "extraction_date": pick(DATES),
        "payment_date": pick(DATES),
    }
    return {
        name: pick(PADDING) + value + pick(PADDING) for name, value in fields.items()
    }


def _random_statement_rows(rng: Random) -> list[dict]:
    rows = []
    for file_no in range(40):
        file_metadata = {
            "file_path": f"{'aéZ'[file_no % 3]}/{file_no // 3}.csv",
            "uploaded_at": timestamp_at(0),
        }
        file_metadata["uploaded_at"] = timestamp_at(
            rng.choice([-0.001, 0, 5, 23.99, 24, 40])
        )
        for row_no in range(2, 22):
            row = file_metadata | {"row_no": row_no} | _random_statement_fields(rng)
            if file_no < 20 and rng.random() < 0.6:
                row |= {
                    "amount": rng.choice(AMOUNTS[:5]),
                    "date": DATES[0],
                    "installments": "1/1",
                }
                row["description"] = rng.choice(DESCRIPTIONS[:5])
            if rng.random() < 0.08:
                row[rng.choice(STATEMENT_FIELDS)] = None
            rows.append(row)
    return rows


def _random_statement_files(rng: Random) -> list[dict]:
    contents = {
        "zero.csv": b"",
        "blank.csv": "\ufeff \r\n\xa0".encode(),
        "gone.csv": None,
        "notes.txt": None,
        "upper.CSV": make_statement_file(line()),
        "latin.csv": make_statement_file(line(description="caf?")).replace(
            b"?", b"\xe9"
        ),
        "wide.csv": make_statement_file(line()).decode().encode("utf-16"),
        "semicolons.csv": make_statement_file(line()).replace(b"|", b";"),
        "few.csv": b"amount|DATE\n1|2",
        "header only.csv": HEADER.encode(),
        "folder/": b"",
        "_hidden/.dot.csv": make_statement_file(line(amount="1")),
        "../out: 100%25 [a]*{b}+~?.csv": make_statement_file(line(amount="2")),
        "twin.csv": make_statement_file(line(amount="3")),
        "twin.csv//"
        + "é" * 300
        + ".csv": make_statement_file(line(amount="4"), HEADER, " ", "1|2"),
    }
    for file_no in range(25):
        columns = rng.sample([*STATEMENT_FIELDS, "extra", "", "category"], 13)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            delimiter="|",
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(
            rng.choice([name, name.upper(), f" {name}\t"]) for name in columns
        )
        for _ in range(20):
            fields = _random_statement_fields(rng)
            if rng.random() < 0.4:
                fields |= {
                    "amount": rng.choice(AMOUNTS[:5]),
                    "date": DATES[0],
                    "installments": "",
                }
            values = [fields.get(name, "x") for name in columns] + ["surplus"]
            writer.writerow(values[: rng.choice([13, 13, 13, 13, 14, 12, 5, 0])])
        prefix = rng.choice(["", "\ufeff", "\n \n"])
        path = f"{file_no % 3}/deep er/s{file_no // 3} (1).csv"
        contents[path] = (prefix + buffer.getvalue()).encode()
    return [
        {"file_path": path, "uploaded_at": timestamp_at(0), "content": c}
        for path, c in contents.items()
    ]


def _random_transaction(rng: Random) -> dict:
    pick = rng.choice
    is_hot_key = rng.random() < 0.5
    return {
        "value": pick(VALUES[:6] if is_hot_key else VALUES),
        "date": pick(DATES[:5] if is_hot_key else DATES),
        "description": (
            pick(DESCRIPTIONS[:4]) if is_hot_key else pick(DESCRIPTIONS) + pick(PADDING)
        ),
        "installment": pick(INSTALLMENTS[:8] if is_hot_key else INSTALLMENTS),
        "bank": pick(["Z9Banco", ""]),
        "doc_type": pick(
            [CREDIT_CARD, CREDIT_CARD, "conta corrente", "credit card statement", ""]
        ),
        "owner": pick(["Rui", "Rui", "Rui", "Ana-Maria", ""]),
        "extraction_date": pick(["", "01-02-2024"]),
        "payment_date": pick([None, "10-02-2024", "10-03-2024"]),
        "settlement_period": pick(PERIODS),
        "category": pick(CATEGORIES),
        "subcategory": pick(SUBCATEGORIES),
        "classification_review_status": pick(
            ["pending", "reviewed", "reviewed", "Pending", None]
        ),
        "source_file": pick([None, "0.csv", "1.csv"]),
    }


def _random_json_body(rng: Random, choices: dict[str, list]) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(BROKEN_BODIES)
    body = {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < 0.7
    }
    if rng.random() < 0.15:
        body[rng.choice([*choices, "note"])] = rng.choice(
            [17, True, ["x"], {"a": 1}, None]
        )
    return json.dumps(body, ensure_ascii=rng.random() < 0.5)


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)
    pick = rng.choice
    rule_ids = [f"{letter}{number}" for letter in "aZ9" for number in range(20)]
    rule_values = dict(zip(RULE_FIELDS, (PATTERNS, CATEGORIES, SUBCATEGORIES)))
    patch_values = dict(
        zip(PATCHABLE_FIELDS, (CATEGORIES, SUBCATEGORIES, ["pending", None]))
    )
    ledger = [
        {"txn_id": f"{pick('aZ9')}{n}"} | _random_transaction(rng) for n in range(900)
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": timestamp_at(pick([-3, 0, 2, 5, 24, 30, 50])),
            "kind": pick(["add", "add", "patch", "patch", "patch", "delete", "PATCH"]),
            "rule_id": pick([rule_ids[0], pick(rule_ids), pick(rule_ids)]),
            "body": _random_json_body(rng, rule_values),
        }
        for request_id in range(-5, 400)
    ]
    patches = [
        {
            "patch_id": patch_id,
            "patched_at": timestamp_at(pick([0, 1, 2])),
            "txn_id": pick(
                [ledger[0]["txn_id"], pick(ledger[:60])["txn_id"], "unknown"]
            ),
            "body": _random_json_body(rng, patch_values),
        }
        for patch_id in range(300)
    ]
    lookups = [
        {
            "lookup_id": lookup_id,
            "kind": pick(["id", "exact", "search", "search", "other"]),
            "rule_id": pick([None, "A0", *rule_ids]),
            "description": pick([None, None, "A", pick(PATTERNS), pick(PATTERNS)]),
            "category": pick([None, None, "", "ÁGUA", "a", "%"]),
            "subcategory": pick([None, None, "", "others", " "]),
        }
        for lookup_id in range(200)
    ]
    return write_tables(
        folder,
        statement_files=_random_statement_files(rng),
        statement_rows=_random_statement_rows(rng),
        ledger_entries=ledger,
        staged_entries=[
            {"stage_id": f"s{n}", "ingested_at": timestamp_at(n % 2)}
            | _random_transaction(rng)
            for n in range(150)
        ],
        classification_rules=[
            rule(rule_id, *map(pick, rule_values.values())) for rule_id in rule_ids[:45]
        ],
        rule_requests=requests + rng.sample(requests, 40),
        ledger_patches=patches + rng.sample(patches, 40),
        rule_lookups=lookups,
    )
