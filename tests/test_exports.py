"""Tests for the exact file output of the exports."""

import json
import shutil

import pytest

from tests.support import rows
from tillhouse.operators import lists
from tillhouse.plans.analytics.queries import regional_pick_lists

# Hand-computed expected reports for the synthetic sample CSVs.
ADA_JSON = '"CustomerID":2,"CustomerName":"Ada Moss"'
BO_JSON = '"CustomerID":10,"CustomerName":"Bo Reyes"'
SHIP_TO_ADA_JSON = (
    '"ShipTo":{'
    + ADA_JSON
    + ',"address_line_1":"1 Elm St #4B","address_line_2":"Holtsville, NY   00501"}'
)
EXPECTED = {
    "prod.json": [
        '{"ProductID":1,"currentPrice":1299.00,"productName":"Oak Table","customers":[{'
        + ADA_JSON
        + "},{"
        + BO_JSON
        + "}]}",
        '{"ProductID":2,"currentPrice":49.50,"productName":"48\\" Shelf","customers":[{'
        + BO_JSON
        + "}]}",
        '{"ProductID":3,"currentPrice":20.00,"productName":"Stool","customers":[]}',
    ],
    "cust.json": [
        '{"CustomerID":2,"customer_name":"Ada Moss","printed_address_1":"1 Elm St #4B",'
        '"printed_address_2":"Holtsville, NY   00501","orders":['
        '{"Order Total":1299.00,"Order Date":"2024-01-06","Shipping Date":null,'
        '"Items":[{"ProductID":1,"Quantity":1,"ProductName":"Oak Table"}]},'
        '{"Order Total":2598.00,"Order Date":"2024-01-04","Shipping Date":null,'
        '"Items":[{"ProductID":1,"Quantity":2,"ProductName":"Oak Table"}]}]}',
        '{"CustomerID":10,"customer_name":"Bo Reyes","printed_address_1":"9 Oak Ave, Rear",'
        '"printed_address_2":"Austin, TX   78701","orders":['
        '{"Order Total":1398.00,"Order Date":"2024-01-05","Shipping Date":"2024-01-07",'
        '"Items":[{"ProductID":1,"Quantity":1,"ProductName":"Oak Table"},'
        '{"ProductID":2,"Quantity":2,"ProductName":"48\\" Shelf"}]}]}',
        '{"CustomerID":11,"customer_name":"Cy Tan","printed_address_1":"5 Pine Rd",'
        '"printed_address_2":"Austin, TX   78701","orders":[]}',
        '{"CustomerID":12,"customer_name":"Di Voss","printed_address_1":"7 Ash Ct",'
        '"printed_address_2":"Holtsville, NY   00501","orders":[]}',
    ],
    "custom1.json": [
        '{"OrderID":102,"OrderDate":"2024-01-04",' + SHIP_TO_ADA_JSON + ","
        '"pull_list":[{"ProductID":1,"ProductName":"Oak Table","Quantity":2}]}',
        '{"OrderID":101,"OrderDate":"2024-01-06",' + SHIP_TO_ADA_JSON + ","
        '"pull_list":[{"ProductID":1,"ProductName":"Oak Table","Quantity":1}]}',
        '{"OrderID":103,"OrderDate":"2024-01-06","ShipTo":{"CustomerID":11,"CustomerName":"Cy Tan",'
        '"address_line_1":"5 Pine Rd","address_line_2":"Austin, TX   78701"},"pull_list":[]}',
    ],
    "custom2.json": [
        '{"ProductID":1,"productName":"Oak Table","currentPrice":1299.00,"availableQuantity":4,'
        '"revenue_summary":{"total_orders":3,"total_units_sold":4,"total_revenue":5196.00},"order_history":['
        '{"OrderID":100,"OrderDate":"2024-01-05","ShippingDate":"2024-01-07","QuantityOrdered":1,'
        + BO_JSON
        + "},"
        '{"OrderID":101,"OrderDate":"2024-01-06","ShippingDate":null,"QuantityOrdered":1,'
        + ADA_JSON
        + "},"
        '{"OrderID":102,"OrderDate":"2024-01-04","ShippingDate":null,"QuantityOrdered":2,'
        + ADA_JSON
        + "}]}",
        '{"ProductID":2,"productName":"48\\" Shelf","currentPrice":49.50,"availableQuantity":10,'
        '"revenue_summary":{"total_orders":1,"total_units_sold":2,"total_revenue":99.00},"order_history":['
        '{"OrderID":100,"OrderDate":"2024-01-05","ShippingDate":"2024-01-07","QuantityOrdered":2,'
        + BO_JSON
        + "}]}",
        '{"ProductID":3,"productName":"Stool","currentPrice":20.00,"availableQuantity":0,'
        '"revenue_summary":{"total_orders":0,"total_units_sold":0,"total_revenue":0.00},"order_history":[]}',
    ],
}


def test_pick_lists_are_partitioned_by_state(spark, awkward_dir, tmp_path):
    states_df = (
        regional_pick_lists(spark, awkward_dir, str(tmp_path))
        .select("state_code")
        .distinct()
    )
    assert len(list((tmp_path / "pick_lists").glob("state=*"))) == states_df.count() > 1
