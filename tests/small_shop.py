"""Sample CSV input small enough to verify by hand. All people and products are fictional."""

from __future__ import annotations

from pathlib import Path

CSV_FILES = {
    "customers.csv": """ID,FN,LN,CT,ST,ZP,S1,S2,EM,BD
2, Ada ,Moss,Holtsville,NY,00501,1 Elm St,4B,ada@example.com,3/7/1985
10,Bo,Reyes,Austin,TX,78701,"9 Oak Ave, Rear",,bo@example.com,1990-12-01
11,Cy,Tan,Austin,TX,78701,5 Pine Rd, ,cy@example.com,0000-00-00
12,Di,Voss,Holtsville,NY,501,7 Ash Ct,,di@example.com,
""",
    "products.csv": """ID,Name,Price,QOH
1,Oak Table,"$1,299.00",4
2,"48"" Shelf",$49.50,10
3,Stool, 20 ,0
""",
    "orders.csv": """OID,CID,Ordered,Shipped
100,10,2024-01-05 09:30:00,2024-01-07 16:00:00
101,2,01/06/2024,Cancelled
102,2,2024-01-04,
103,11,01/06/2024 08:00:00,0000-00-00 00:00:00
""",
    "orderlines.csv": "OID,PID\n100,1\n100,2\n100, 02\n101,1\n102,1\n102,1\n",
}


def write_sample_csvs(output_dir: Path, **extra_lines: str) -> str:
    """Write the four CSV files, appending any `extra_lines` (keyed by file stem), and return the directory path."""
    output_dir.mkdir()
    for name, text in CSV_FILES.items():
        (output_dir / name).write_text(
            text + extra_lines.get(name.removesuffix(".csv"), ""), encoding="utf-8"
        )
    return str(output_dir)
