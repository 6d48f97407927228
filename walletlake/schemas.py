"""Declared schemas of the raw input tables.

Reading with a declared schema keeps the jobs independent of whatever a
writer happened to produce and lets Spark skip schema inference.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(36, 8)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I = T.StringType(), T.LongType(), T.IntegerType()

TABLES: dict[str, T.StructType] = {
    "app_users": _schema(("id", L), ("operation_country", S), ("createdat", TS), ("tax_id", S),
                         ("identity_document_value", S)),
    "user_accounts": _schema(("id", L), ("owner_id", L), ("level_id", S), ("state", S),
                             ("created_at", TS), ("street", S), ("number", S), ("locality", S),
                             ("province", S), ("zip_code", S), ("argentinian_postal_code", S)),
    "activities": _schema(("activity_id", L), ("transaction_id", S), ("user_id", L),
                          ("account_id", L), ("transaction_type", S), ("operation_type", S),
                          ("state", S), ("currency", S), ("amount", MONEY), ("visible", I),
                          ("updated_by_id", L), ("createdat", TS), ("loaded_at", TS)),
    "crypto_purchases": _schema(("purchase_id", L), ("transaction_id", S), ("user_id", L),
                                ("created_at", TS), ("purchase_currency", S),
                                ("purchased_amount", MONEY), ("purchase_price_amount", MONEY),
                                ("spending_money_amount", MONEY), ("spending_money_currency", S),
                                ("usd_price_in_spending_fiat_currency", MONEY)),
    "crypto_sales": _schema(("sale_id", L), ("transaction_id", S), ("created_at", TS),
                            ("user_id", L), ("account_id", L), ("currency", S), ("amount", MONEY),
                            ("crypto_sale_price_amount", MONEY), ("income_amount", MONEY),
                            ("destination_currency", S), ("usd_sale_price_amount", MONEY),
                            ("usd_sale_price_currency", S)),
    "trade_fees": _schema(("fee_id", L), ("transaction_id", S), ("concept_code", S),
                          ("fee_amount", MONEY), ("fee_currency", S), ("created_at", TS)),
    "wallets": _schema(("id", L), ("userid", L), ("account_id", L), ("assettypeid", S),
                       ("balance", MONEY), ("createdat", TS), ("updatedat", TS)),
    "price_quotes": _schema(("id", L), ("base_currency", S), ("quote_currency", S),
                            ("buy_price", MONEY), ("sell_price", MONEY),
                            ("refreshable", T.BooleanType()), ("created_at", TS),
                            ("updated_at", TS)),
    "card_requests": _schema(("id", L), ("external_request_id", S), ("card_account_id", L),
                             ("user_account_id", L), ("created_at", TS)),
    "card_feed_lines": _schema(("line_id", L), ("feed", S), ("file_name", S), ("line_no", I),
                               ("raw", T.BinaryType())),
    "attribution_events": _schema(("appsflyer_id", S), ("platform", S), ("customer_user_id", S),
                                  ("event_name", S), ("event_time", TS), ("install_time", TS),
                                  ("media_source", S), ("af_prt", S), ("af_channel", S),
                                  ("campaign", S)),
    "fx_sheet_rows": _schema(("sheet", S), ("row_no", I), ("fecha", S), ("ccl", S),
                             ("tc_factura", S), ("billete_compra", S), ("billete_venta", S),
                             ("divisa_compra", S), ("divisa_venta", S)),
}
