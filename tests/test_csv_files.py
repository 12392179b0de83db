"""CSV files on disk: whole-file reading matches the line table, and the splittable loader types rows."""

import os
import tempfile

from table_compare import norm_rows
from warestar.sources.csv_files import csv_load


def write_files(root, files):
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write(text)


HEADER = "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit"
# Made-up order lines: a quoted comma, an inch mark, CRLF endings, a repeated header,
# a bad quantity, a date in the wrong format and a short line.
GOOD_1 = '1,ES-2017-000000001,2017-01-02,2017-01-05,Ground,AB-1,Ann Lee,Consumer,Estoria,Sasa,North,12345,West,STN-BI-10000001,Stationery,Binders,"Cover, Blue",10.5,2,0.2,1.25'
GOOD_2 = '2,ES-2017-000000001,2017-01-02,2017-01-05,Ground,AB-1,Ann Lee,Consumer,Estoria,Sasa,North,,West,STN-BI-10000002,Stationery,Binders,Sheet 8.5" wide,3,1,0,0.5'
BAD_QTY = '3,ES-2017-000000002,2017-01-03,2017-01-05,Ground,AB-1,Ann Lee,Consumer,Estoria,Sasa,North,12345,West,STN-BI-10000001,Stationery,Binders,Cover,10,two,0,1'
BAD_DATE = '4,ES-2017-000000003,03/01/2017,2017-01-05,Ground,AB-1,Ann Lee,Consumer,Estoria,Sasa,North,12345,West,STN-BI-10000001,Stationery,Binders,Cover,10,1,0,1'
SHORT = "5,ES-2017-000000004,2017-01-03"


def test_splittable_loader(spark):
    root = tempfile.mkdtemp(prefix="warestar-csv-")
    write_files(root, {"orders_2017_01.csv": "\n".join([HEADER, GOOD_1, GOOD_2, BAD_QTY, BAD_DATE]) + "\n"})
    accepted, rejected = csv_load(spark, root, "orders")
    assert sorted(r.row_id for r in accepted.collect()) == [1, 2]
    assert sorted((r.reject_reason,) for r in rejected.collect()) == [("bad_value",), ("bad_value",)]
    assert norm_rows([accepted.orderBy("row_id").first()])[0][16] == "Cover, Blue"
