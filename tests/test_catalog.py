"""Catalog folder reading: layouts, cleaning, labels and the lookup."""

from ledgerlens.operators.lookup import assign_company, product_lookup
from ledgerlens.sources import catalog as cat

# A small catalog folder given as text lines (file, line number, text).
EDGE_FILES = {
    "Acme_Products.csv": "Product Name\nAlpha 1kg\n\tBeta 500ml \nShared 1 Lt\n\nNA\n",
    "Odd_TechProduct_Names.csv": "Item\nDelta 5kg\n",
    "Zen_Co_Products.csv": 'sku,Product Name\n1,Shared 1 Lt\n2,Gamma  2kg\n3,"Quoted, ""name"""\n',
    "notes.txt": "Product Name\nAlpha 1kg\n",
    "archive/Acme_Products.csv": "Product Name\nOld 1kg\n",
    "Head_Only_Products.csv": "﻿Product Name\n",
    "Lower_Products.CSV": "Product Name\n Upper \n",
}


def catalog_lines(spark):
    rows, line_id = [], 0
    for name, text in EDGE_FILES.items():
        for no, line in enumerate(text.split("\n")[:-1] if text.endswith("\n") else text.split("\n")):
            rows.append((line_id, name, no, line))
            line_id += 1
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, text string")


def test_read_catalog_layouts_and_cleaning(spark):
    got = {(r.SOURCE_FILE, r.line_no, r.COMPANY, r.PRODUCT)
           for r in cat.read_catalog(catalog_lines(spark)).collect()}
    assert got == {
        ("Acme_Products.csv", 1, "Acme", "Alpha 1kg"),
        ("Acme_Products.csv", 2, "Acme", "Beta 500ml"),
        ("Acme_Products.csv", 3, "Acme", "Shared 1 Lt"),
        ("Odd_TechProduct_Names.csv", 1, "Odd TechProduct Names.csv", "Delta 5kg"),
        ("Zen_Co_Products.csv", 1, "Zen Co", "Shared 1 Lt"),
        ("Zen_Co_Products.csv", 2, "Zen Co", "Gamma  2kg"),
        ("Zen_Co_Products.csv", 3, "Zen Co", 'Quoted, "name"'),
        ("Lower_Products.CSV", 1, "Lower Products.CSV", "Upper"),
    }


def test_company_labels(spark):
    got = {r.file_name: r.COMPANY for r in cat.company_from_filename(catalog_lines(spark)).collect()}
    assert got["Zen_Co_Products.csv"] == "Zen Co"
    assert got["Odd_TechProduct_Names.csv"] == "Odd TechProduct Names.csv"
    assert "notes.txt" not in got and "archive/Acme_Products.csv" not in got
    over = cat.company_from_filename(catalog_lines(spark), {"Zen Co": "Zen Company"})
    assert {r.COMPANY for r in over.collect()} >= {"Zen Company"}


def test_lookup_collision_goes_to_greatest_file(spark):
    lookup = {r.PRODUCT: r.COMPANY for r in product_lookup(cat.read_catalog(catalog_lines(spark))).collect()}
    assert lookup["Shared 1 Lt"] == "Zen Co"
    assert len(lookup) == 7


def test_assign_company_exact_match_and_default(spark):
    lookup = product_lookup(cat.read_catalog(catalog_lines(spark)))
    sales = spark.createDataFrame(
        [(0, "Alpha 1kg"), (1, "alpha 1kg"), (2, None), (3, "Shared 1 Lt"), (4, " Alpha 1kg"), (5, "Alpha 1kg")],
        "line_id long, ITNAME string")
    got = {r.line_id: r.COMPANY for r in assign_company(sales, lookup).collect()}
    assert got == {0: "Acme", 1: "Other", 2: "Other", 3: "Zen Co", 4: "Other", 5: "Acme"}


def test_salted_join_path_gives_same_answer(spark):
    lookup = product_lookup(cat.read_catalog(catalog_lines(spark)))
    sales = spark.createDataFrame([(i, "Alpha 1kg" if i % 3 else "Gamma  2kg") for i in range(300)],
                                  "line_id long, ITNAME string")
    broadcast = {r.line_id: r.COMPANY for r in assign_company(sales, lookup).collect()}
    salted = {r.line_id: r.COMPANY for r in assign_company(sales, lookup, max_broadcast_rows=0).collect()}
    assert broadcast == salted and len(salted) == 300
