"""Generate small landing tables full of edge cases.

All names, addresses and malformed strings are synthetic. Values are sampled with a fixed seed
from pools that mix valid values with each kind of bad data the parsers must handle.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

STORES = ("MSSQL_SRC", "MySQL", "SUPABASE", "MongoDB")
DATES_WITH_RATES = (
    "2024-01-01",
    "2024-02-29",
    "2024-07-15",
    "2025-03-03",
    "2025-08-20",
    "2025-12-31",
)
DATES = (
    *(
        day + time
        for day in DATES_WITH_RATES
        for time in ("", " 10:00:00", "T23:59:59-06:00")
    ),
    *("2024-07-16", "2025-09-01", "2023-12-31", "2026-01-01"),
    *("2024-02-30", "05/03/2024", " 2024-03-01", "2024-3-1", "0000-01-01", "", None),
)
REQUEST_DATES = ("2024/05/06", 1717200000000, "86399999", "ayer", "9" * 14, *DATES[:3])
AMOUNTS = (
    *("10", "2500.00", "19.99", "733.335", " 7.5 ", "52000", "0.005", "12500000.50")
    * 3,
    *("0", "-3.005", "999999999999.99"),
    *("1,250.00", "12.", ".5", "1e3", "5\n", "٣", "+4", "", None),
)
CHANNELS = (
    "WEB",
    "APP",
    "TIENDA",
    "PARTNER",
    " app ",
    "Online",
    "TELÉFONO",
    "kiosco",
    " ",
    None,
)
CURRENCIES = ("USD", "CRC") * 4 + ("crc", " usd", "EUR", "MXN", "", None)
NAMES = (
    "Taza",
    " taza",
    "TAZA ",
    "Café",
    "Café",
    "Olla",
    "Vela",
    "Red",
    "Sal",
    "𝒵",
    "ｚ",
)
CATEGORIES = ("Hogar", "hogar ", "Jardín", "Jardin", " ", "", None)
EMAILS = (
    *(f"persona{number}@correo.example" for number in range(14)),
    *(" Persona1@Correo.example ", "sin-arroba", " ", "", None),
)
GENDERS = ("Masculino", "Mujer", " hombre", "f", "F", "X", "", None)
CODES = (
    "SKU-1",
    "sku-1 ",
    "SKU-2",
    "SKU-003",
    "S0007",
    "ALT-3",
    "PENDIENTE",
    "0",
    "9" * 19,
    " ",
)
TIMESTAMPS = (
    datetime(2024, 6, 1),
    datetime(2024, 12, 31, 23),
    datetime(2025, 1, 1),
    None,
)
MALFORMED_JSON = (
    None,
    "",
    '{"id": "art-1", "nom',
    "[]",
    "null",
    '{"id": "art-1"} x',
    "{'id': 1}",
)

CUSTOMER_COUNT = 32
PRODUCT_COUNT = 48


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return the generated rows for each landing table, keyed by table name."""
    generator = _RowGenerator(seed)
    return {
        "store_customers": [
            generator.customer(key) for key in range(1, CUSTOMER_COUNT + 1)
        ],
        "store_products": [
            generator.product(key) for key in range(1, PRODUCT_COUNT + 1)
        ],
        "store_orders": generator.with_copies(
            [generator.order(key) for key in range(1, 121)]
        ),
        "store_order_details": generator.with_copies(
            [generator.detail(key) for key in range(1, 321)]
        ),
        "doc_orders": generator.with_copies(
            [generator.document(key) for key in range(50)]
        ),
        "mapping_entries": [generator.mapping_entry(key) for key in range(1, 16)],
        "graph_nodes": generator.nodes(),
        "graph_edges": generator.with_copies(generator.edges()),
        "api_requests": generator.with_copies(
            [generator.request(key) for key in range(1, 201)]
        ),
        "fact_history": [generator.sale(key) for key in range(1, 701)],
        "exchange_rates": generator.rates(),
        "rate_responses": generator.with_copies(
            [generator.response(key) for key in range(1, 31)]
        ),
    }


class _RowGenerator(random.Random):
    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.sample(rows, len(rows) // 8) + [rows[0]] * 5
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def member_of(self, store: str, count: int) -> int | None:
        """Pick a foreign key: usually valid for the store, else cross-store, unknown or null."""
        store_ids = [key for key in range(1, count + 1) if STORES[key % 4] == store]
        return self.choice([*store_ids, *store_ids, 1, 999, None])

    def moment(self) -> datetime | None:
        day = self.choice((*DATES_WITH_RATES, "2024-07-16", "2023-12-30", None))
        return datetime.fromisoformat(f"{day}T23:30") if day else None

    def properties(self, **pools: tuple) -> dict:
        """Sample each property from its value pool, randomly omitting some properties."""
        return {
            name: self.choice(pool)
            for name, pool in pools.items()
            if self.random() < 0.85
        }

    def json_text(self, value: dict) -> str | None:
        return (
            self.choice(MALFORMED_JSON) if self.random() < 0.08 else json.dumps(value)
        )

    def customer(self, key: int) -> dict:
        return {
            "customer_id": key,
            "source_system": STORES[key % 4],
            "source_key": f"c{key // 4}",
            "name": self.choice(("Ana", " ana", "Bo", "Ñu", "", "x" * 101, None)),
            "email": self.choice(EMAILS),
            "gender": self.choice(GENDERS),
            "country": self.choice(("Norte", " norte", "Súr", "", None)),
            "created_at": self.choice(DATES),
            "active": self.choice((True, True, True, False, None)),
            "loaded_at": self.choice(TIMESTAMPS),
        }

    def product(self, key: int) -> dict:
        return {
            "product_id": key,
            "source_system": STORES[key % 4],
            "source_key": ("SKU-{}", "ALT-{}", "u{}", "m{}")[key % 4].format(key // 4),
            "sku": self.choice((*CODES, *[None] * 8)),
            "codigo_alt": self.choice(("ALT-3", "alt-4", "m2", *[None] * 6)),
            "codigo_mongo": self.choice(
                (f"MG-{key}", f"MG-{key}", f"MG-{key}", "SKU-2", "", None)
            ),
            "name": self.choice((*NAMES, " ", None)),
            "category": self.choice(CATEGORIES),
            "registered_on": self.choice((date(2024, 1, 1), date(2025, 8, 20), None)),
            "active": self.choice((True, True, True, False, None)),
        }

    def order(self, key: int) -> dict:
        return {
            "order_id": key,
            "source_system": STORES[key % 3],
            "customer_id": self.member_of(STORES[key % 3], CUSTOMER_COUNT),
            "ordered_at": self.choice(DATES),
            "channel": self.choice(CHANNELS),
            "currency": self.choice(CURRENCIES),
            "total": self.choice((*AMOUNTS, "-1", "1")),
            "loaded_at": self.choice(TIMESTAMPS),
        }

    def detail(self, key: int) -> dict:
        order_id = self.randint(5, 126)
        store = STORES[order_id % 3] if self.random() < 0.95 else self.choice(STORES)
        return {
            "detail_id": key,
            "source_system": store,
            "order_id": order_id,
            "product_id": self.member_of(store, PRODUCT_COUNT),
            "quantity": self.choice((1, 1, 2, 3, 7, 1000, 0, -2, None)),
            "unit_price": self.choice(AMOUNTS),
            "loaded_at": self.choice(TIMESTAMPS),
        }

    def document(self, key: int) -> dict:
        prices = (*map(Decimal, ("1500", "2600", "99.50", "1500", "0", "-5")), None)
        items = [
            self.properties(
                producto_id=(*(f"m{number}" for number in range(13)), "", None),
                equivalencias=(None, {"sku": "SKU-2"}, {"sku": "", "alt": "ALT-3"}),
                sku=(None, "MG-3", "m2", ""),
                descripcion=("nota", "", None),
                cantidad=(1, 2, 5, 1, 0, -1),
                precio_unit=prices,
            )
            for _ in range(self.randint(0, 4))
        ]
        return {
            "order_key": f"d-{key}",
            "client_id": self.choice(
                (*(f"c{number}" for number in range(9)), "", None)
            ),
            "fecha": self.moment(),
            "canal": self.choice(("Online", "Tienda", "Telefono", "online", None)),
            "moneda": self.choice(("CRC", "CRC", "CRC", "USD", "crc", " ", "", None)),
            "total": self.choice(prices),
            "items": self.choice((items, items, items, [*items, None], None)),
            "metadatos": self.choice((None, {"cupon": None}, {"cupon": "DIEZ"})),
            "loaded_at": self.choice(TIMESTAMPS),
        }

    def mapping_entry(self, key: int) -> dict:
        return {
            "entry_id": key,
            "codigo_alt": self.choice(
                ("ALT-1", "ALT-2", "ALT-3", "ALT-4", " alt-5", "", None)
            ),
            "sku": self.choice(("SKU-1", "SKU-5", "SKU-77", "ALT-6", "", None)),
            "nombre": self.choice(("Taza", "", None)),
        }

    def nodes(self) -> list[dict]:
        node_specs = {
            "Cliente": (
                "cli",
                8,
                dict(nombre=NAMES, email=EMAILS, genero=GENDERS, pais=("Este",)),
            ),
            "Producto": (
                "art",
                24,
                dict(nombre=(*NAMES, 7, " ", None), precio=(3.5,), sku=CODES),
            ),
            "Orden": ("ped", 25, dict(fecha=DATES, canal=CHANNELS)),
            "Categoria": ("cat", 3, dict(nombre=(*CATEGORIES, "Luz"))),
        }
        nodes = [
            (label, f"{prefix}-{number}", self.json_text(self.properties(**properties)))
            for label, (prefix, count, properties) in node_specs.items()
            for number in range(count)
        ]
        nodes.append(("Categoria", "art-1", "{}"))
        return [
            dict(zip(("node_label", "node_key", "props_json"), node)) for node in nodes
        ]

    def edges(self) -> list[dict]:
        key_specs = {
            "Cliente": ("cli", 9),
            "Producto": ("art", 25),
            "Orden": ("ped", 26),
        }
        key_specs["Categoria"] = ("cat", 4)

        def pick_node(label: str) -> tuple[str | None, str | None]:
            key = f"{key_specs[label][0]}-{self.randrange(key_specs[label][1])}"
            return self.choice(
                [(label, key)] * 20 + [(None, key), (label, None), (label, " ")]
            )

        def make_item_json() -> str | None:
            quantities = (1, 2, "3", 0, -1, 2.0, "dos")
            prices = (9.99, 12500000.5, "40", 0, "x")
            return self.json_text(
                self.properties(
                    cantidad=quantities,
                    quantity=quantities,
                    precio_unit=prices,
                    unit_price=prices,
                    moneda=CURRENCIES,
                )
            )

        edge_specs = (
            ("REALIZO", "Cliente", "Orden", 34),
            ("CONTIENE", "Orden", "Producto", 45),
            ("CONTIENTE", "Orden", "Producto", 15),
            ("PERTENECE_A", "Producto", "Categoria", 22),
            ("Perteneciente_A", "Producto", "Categoria", 6),
            ("EQUIVALE_A", "Producto", "Producto", 18),
        )
        fields = (
            "edge_type",
            "from_label",
            "from_key",
            "to_label",
            "to_key",
            "props_json",
        )
        return [
            dict(
                zip(
                    fields,
                    (
                        edge_type,
                        *pick_node(src),
                        *pick_node(dst),
                        make_item_json() if "CONT" in edge_type else "{}",
                    ),
                )
            )
            for edge_type, src, dst, count in edge_specs
            for _ in range(count)
        ]

    def request(self, key: int) -> dict:
        product_ids = ("art-1", "art-2", "art-3", "art-5", "art-99", 12, "", None)
        customer_ids = ("cli-1", "cli-2", "cli-50", "", None)
        names = ("Uno", "Dos", "", None)
        items = [
            self.properties(
                productoId=product_ids,
                id=product_ids,
                sku=("S-1", None),
                nombre=names,
                cantidad=(1, "2", 0, 2.5, None),
                precio_unit=(9.99, "0", "caro", None),
                precioUnit=(12500000.5, None),
                precio=("3.005", None),
            )
            for _ in range(self.randint(0, 3))
        ]
        bodies = {
            "order": self.properties(
                cliente=(
                    self.properties(
                        id=customer_ids, clienteId=customer_ids, name=names
                    ),
                    None,
                ),
                orden=(
                    self.properties(
                        id=("ped-1", "ped-2", "ped-70", "", None),
                        ordenId=("ped-3", None),
                        fecha=REQUEST_DATES,
                        canal=CHANNELS,
                        moneda=CURRENCIES,
                        total=(12.345, "7", "mucho"),
                    ),
                ),
                items=(items, items, [*items, None], None),
            ),
            "cart": self.properties(
                productIds=(
                    "1",
                    "1,2",
                    " 2 ,01,1",
                    "3,4,5",
                    "x,6,,7a,1.5",
                    "9" * 19,
                    "40",
                    "",
                    2,
                ),
                topN=(1, "3", 0, -1, 50, "x"),
            ),
            "customer": self.properties(
                id=customer_ids, nombre=names, genero=GENDERS, pais=names
            ),
            "product": self.properties(
                id=product_ids, nombre=names, categoria=("cat-1", *names)
            ),
            "link": self.properties(id=product_ids, equivalenteId=product_ids),
        }
        endpoint = self.choice(list(bodies))
        return {
            "request_id": key,
            "received_at": datetime(2025, 1, 1, 23)
            + timedelta(hours=self.randrange(6)),
            "endpoint": endpoint,
            "body": self.json_text(bodies[endpoint]),
        }

    def sale(self, key: int) -> dict:
        order_id = self.randint(1, 260)
        sold_at = self.moment()
        price = Decimal(self.randrange(5000)) / 100
        quantity = self.choice((1, 1, 2, 3, 0, -1))
        co_purchased_ids = [2 + order_id % 3 * 2, 3 + order_id % 3 * 2]
        return {
            "sale_id": key,
            "order_id": order_id,
            "customer_id": self.choice(
                (1, 1, 1, 999, *range(1, CUSTOMER_COUNT + 1, 3))
            ),
            "product_id": self.choice((1, 1, 999, 10, 11, *co_purchased_ids * 3)),
            "sale_date": sold_at.date() if sold_at else None,
            "channel": self.choice(CHANNELS),
            "quantity": quantity,
            "unit_price_usd": price,
            "line_total_usd": price * quantity,
            "discount_pct": self.choice((Decimal("0"), Decimal("12.5"), None)),
            "loaded_at": self.choice(TIMESTAMPS),
        }

    def rates(self) -> list[dict]:
        quotes = [
            ("CRC", day, Decimal(500) + Decimal(self.randrange(40)))
            for day in DATES_WITH_RATES
        ]
        quotes += [("EUR", "2024-02-01", Decimal("0.9"))]
        quotes += [("EUR", "2025-03-03", Decimal("0.923457"))]
        return [
            {
                "rate_date": date.fromisoformat(day),
                "from_currency": currency,
                "to_currency": "USD",
                "rate": rate,
                "origin": self.choice(("MANUAL", None)),
            }
            for currency, day, rate in quotes
        ]

    def response(self, key: int) -> dict:
        timestamps = [
            f"{day}T00:00:00-06:00"
            for day in (*DATES_WITH_RATES[1:4], "2024-07-16", "2023-12-30")
        ]
        timestamps += [
            "2024-02-30T00:00:00-06:00",
            "2024-01-01T25:00:00-06:00",
            "2024-01-01",
            None,
        ]
        values = (
            "511.25000000",
            "498.1234565",
            " 505 ",
            "530",
            "0.0000004",
            "-1",
            "n.d.",
            None,
        )

        def make_observation_xml() -> str:
            children = {
                "DES_FECHA": self.choice(timestamps),
                "NUM_VALOR": self.choice(values),
            }
            inner_xml = "".join(
                f"<{tag}>{text}</{tag}>" for tag, text in children.items() if text
            )
            return f"<INGC011_CAT_INDICADORECONOMIC>{inner_xml}</INGC011_CAT_INDICADORECONOMIC>"

        body = f"<Datos>{''.join(make_observation_xml() for _ in range(self.randint(1, 6)))}</Datos>"
        return {
            "response_id": key,
            "kind": self.choice(("history", "daily")),
            "fetched_at": datetime(2025, 1, self.randint(1, 4)),
            "body": self.choice([body] * 8 + [body[:-8], "<Datos />", "", None]),
        }
