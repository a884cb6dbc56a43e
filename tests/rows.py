"""Small hand-built raw tables for edge-case tests."""

from ordermesh import schemas

B2C_FIELDS = [f.name for f in schemas.B2C_ORDER_LINES.fields]


def b2c_line(**values):
    """A retail line: every column NULL unless given. Values are made up for the tests."""
    base = {
        "network_order_id": "o1",
        "seller_np": "seller.a.example",
        "provider_id": "p1",
        "domain": "nic2004:52110",
        "order_status": "Completed",
        "sub_category": "Rice",
        "category": "Grocery",
        "qty": "1",
        "delivery_pincode": "110001",
        "seller_pincode": "560001",
        "created_at": "2024-03-05T10:00:00",
    }
    base.update(values)
    return tuple(base.get(f) for f in B2C_FIELDS)


def b2c_frame(spark, *lines):
    return spark.createDataFrame(list(lines), schemas.B2C_ORDER_LINES)


def sheet_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.PINCODE_AREAS)


SHEET = [
    ("110001", "New Delhi", "Delhi", "DL"),
    ("560001", "Bengaluru", "Karnataka", "KA"),
    ("560001", "Bengaluru", "Karnataka", "KA"),  # verbatim repeat: still unambiguous
    ("400001", "Mumbai", "Maharashtra", "MH"),
    ("400001", "Mumbai City", "Maharashtra", "MH"),  # listed under two districts: ambiguous
    ("600001", None, "Tamil Nadu", "TN"),
]
