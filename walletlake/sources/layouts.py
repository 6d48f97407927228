"""Fixed-width layouts of the card processor's daily files.

Each field is (name, start, stop, kind) with 0-based, stop-exclusive
character offsets.  Kinds: ``text`` (untrimmed, all spaces is NULL),
``text_noquote`` (apostrophes removed), ``amount`` (digits with the layout's
implied decimals, all zeros is NULL), ``ts`` / ``date`` (parsed with the
layout's formats), ``ts_lenient`` (an invalid value is NULL) and ``empty``
(always NULL).  The offsets are the processor's published record formats.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    name: str
    line_length: int
    scale: int
    ts_format: str
    date_format: str
    fields: tuple[tuple[str, int, int, str], ...]

    def field_names(self) -> list[str]:
        return [f[0] for f in self.fields]


# Clearing (settlement) file: 1,500-character lines, amounts with 4 implied decimals.
SETTLEMENT = Layout("settlement", 1500, 4, "yyyyMMddHHmmss", "yyyyMMdd", (
    ("card_last4", 13, 17, "text"),
    ("account_number", 32, 42, "text"),
    ("merchant_code", 50, 65, "text_noquote"),
    ("merchant_name", 65, 87, "text_noquote"),
    ("authorization_code", 97, 103, "text"),
    ("acquirer_ica", 103, 114, "text"),
    ("movement_description", 119, 149, "text"),
    ("operation_time", 180, 194, "ts"),
    ("presentation_date", 194, 202, "date"),
    ("amount", 234, 248, "amount"),
    ("original_currency_code", 248, 251, "text"),
    ("original_amount", 251, 265, "amount"),
    ("interest_amount", 265, 279, "amount"),
    ("vat_amount", 279, 293, "amount"),
    ("total_amount", 293, 307, "amount"),
    ("financing_discount", 307, 321, "amount"),
    ("financing_discount_vat", 321, 335, "amount"),
    ("compensation_amount", 453, 466, "amount"),
    ("compensation_sign", 466, 467, "text"),
    ("rg4240_perception", 467, 480, "amount"),
    ("rg4240_perception_sign", 480, 481, "text"),
    ("compensation_currency", 495, 498, "text"),
    ("authorization_amount", 498, 511, "amount"),
    ("authorization_amount_sign", 511, 512, "text"),
    ("authorization_currency", 512, 515, "text"),
    ("authorization_amount_converted", 515, 528, "amount"),
    ("authorization_amount_sign2", 511, 512, "text"),
    ("converted_authorization_currency", 529, 532, "text"),
    ("ipm_de6_amount", 532, 545, "amount"),
    ("ipm_de6_sign", 545, 546, "text"),
    ("ipm_de51_currency", 546, 549, "text"),
    ("external_account", 569, 1069, "text"),
    ("request_id", 1069, 1119, "text"),
    ("law_27541_perception", 1119, 1132, "amount"),
    ("law_27541_perception_sign", 1132, 1133, "text"),
    ("digital_services_vat", 1133, 1146, "amount"),
    ("digital_services_vat_sign", 1146, 1147, "text"),
    ("digital_services_gross_income", 1147, 1160, "amount"),
    ("digital_services_gross_income_sign", 1160, 1161, "text"),
    ("digital_services_province", 1161, 1163, "text"),
    ("rg4815_amount", 1183, 1196, "amount"),
    ("rg4815_sign", 1196, 1197, "text"),
    ("record_type", 0, 1, "text"),
    ("brand", 17, 22, "text"),
    ("issuer_entity", 22, 27, "text"),
    ("branch", 27, 32, "text"),
    ("member_type", 42, 44, "text"),
    ("account_group", 44, 47, "text"),
    ("transaction_kind", 47, 50, "text"),
    ("merchant_postal_code", 87, 97, "text"),
    ("movement_code", 114, 119, "text"),
    ("plan_type", 172, 174, "text"),
    ("installment_plan", 174, 177, "text"),
    ("current_installment", 177, 180, "text"),
    ("currency_code", 231, 234, "text"),
    ("debit_credit", 391, 392, "text"),
    ("amortization_type", 392, 393, "text"),
    ("card_type", 393, 394, "text"),
    ("nominal_annual_rate", 394, 403, "amount"),
    ("effective_annual_rate", 403, 412, "amount"),
    ("interchange_rate", 412, 421, "amount"),
    ("issuer_fee", 421, 434, "amount"),
    ("issuer_fee_sign", 434, 435, "text"),
    ("issuer_fee_vat", 435, 448, "amount"),
    ("issuer_fee_vat_sign", 434, 435, "text"),
    ("message_reason", 449, 453, "text"),
    ("product_type", 481, 484, "text"),
    ("merchant_closing_date", 484, 492, "text"),
    ("plan", 492, 495, "text"),
    ("status", 1163, 1183, "text"),
    ("filler", 1196, 1500, "text"),
    ("auth_id", 549, 559, "text"),
    ("auth_code", 559, 569, "text"),
    ("voucher", 149, 172, "text"),
    ("installment_amount", 335, 349, "amount"),
    ("installment_interest", 349, 363, "amount"),
    ("installment_vat", 363, 377, "amount"),
    ("installment_total", 377, 391, "amount"),
    ("account_closing_date", 202, 210, "date"),
    ("clearing_date", 210, 218, "date"),
    ("deferral_date", 218, 226, "date"),
    ("mcc", 226, 231, "text"),
    ("extra_1", 0, 0, "empty"),
    ("extra_2", 0, 0, "empty"),
    ("extra_3", 0, 0, "empty"),
))

# Authorization file: 1,250-character lines, amounts with 2 implied decimals,
# day-first timestamps.
AUTHORIZATION = Layout("authorization", 1250, 2, "ddMMyyyyHHmmss", "ddMMyyyy", (
    ("account_number", 1, 11, "text"),
    ("card_last4", 27, 31, "text"),
    ("processed_at", 37, 51, "ts"),
    ("amount", 51, 75, "amount"),
    ("auth_currency", 78, 81, "text"),
    ("plan", 81, 99, "text"),
    ("authorization_code", 102, 112, "text"),
    ("forced", 112, 113, "text"),
    ("reversal_flag", 113, 114, "text"),
    ("auto_debit", 114, 115, "text"),
    ("merchant_code", 115, 130, "text"),
    ("merchant_name", 130, 170, "text_noquote"),
    ("status", 170, 179, "text"),
    ("reject_reason", 183, 263, "text"),
    ("ica", 263, 274, "text"),
    ("mcc", 274, 278, "text"),
    ("original_currency_iso", 379, 382, "text"),
    ("original_amount", 382, 395, "amount"),
    ("converted_amount", 395, 408, "amount"),
    ("converted_amount_sign", 408, 409, "text"),
    ("rg4240_amount", 561, 574, "amount"),
    ("rg4240_sign", 574, 575, "text"),
    ("rg4240_gross_income", 575, 588, "amount"),
    ("rg4240_gross_income_sign", 588, 589, "text"),
    ("rg4240_province", 589, 591, "text"),
    ("country_tax", 591, 604, "amount"),
    ("country_tax_sign", 604, 605, "text"),
    ("status_time", 612, 626, "ts_lenient"),
    ("rg4815_amount", 626, 639, "amount"),
    ("rg4815_sign", 639, 640, "text"),
    ("external_account", 900, 1200, "text"),
    ("request_id", 1200, 1250, "text"),
    ("record_type", 0, 1, "text"),
    ("additional_number", 11, 15, "text"),
    ("currency_code", 75, 78, "text"),
    ("installments", 99, 102, "text"),
    ("related", 179, 181, "text"),
    ("origin", 181, 183, "text"),
    ("tcc", 278, 279, "text"),
    ("fraud_rule_code", 279, 289, "text"),
    ("fraud_rule_description", 289, 339, "text"),
    ("entry_mode", 339, 341, "text"),
    ("pos_terminal", 341, 357, "text"),
    ("status_copy", 170, 179, "text"),
    ("stand_in", 377, 379, "text"),
    ("filler", 640, 900, "text"),
    ("operator", 357, 377, "text"),
    ("charges_total", 409, 422, "amount"),
    ("charges_total_sign", 422, 423, "text"),
    ("charges_vat_total", 423, 436, "amount"),
    ("charges_vat_total_sign", 436, 437, "text"),
    ("charges_total_converted", 437, 450, "amount"),
    ("charges_total_converted_sign", 450, 451, "text"),
    ("charges_vat_total_converted", 451, 464, "amount"),
    ("charges_vat_total_converted_sign", 464, 465, "text"),
    ("charge_1_concept", 465, 470, "text"),
    ("charge_1_amount", 470, 483, "amount"),
    ("charge_1_sign", 483, 484, "text"),
    ("charge_1_vat", 484, 497, "amount"),
    ("charge_2_concept", 497, 502, "text"),
    ("charge_2_amount", 502, 515, "amount"),
    ("charge_2_sign", 515, 516, "text"),
    ("charge_2_vat", 516, 529, "amount"),
    ("charge_3_concept", 529, 534, "text"),
    ("charge_3_amount", 534, 547, "amount"),
    ("charge_3_sign", 547, 548, "text"),
    ("charge_3_vat", 548, 561, "amount"),
    ("extra_1", 0, 0, "empty"),
    ("extra_2", 0, 0, "empty"),
    ("extra_3", 0, 0, "empty"),
))

LAYOUTS = {SETTLEMENT.name: SETTLEMENT, AUTHORIZATION.name: AUTHORIZATION}

# Columns of the published tables, in order.
SETTLEMENT_COLUMNS = [
    "file_name", "line_no", "card_last4", "account_number", "merchant_code", "merchant_name",
    "operation_time", "presentation_date", "mcc", "currency_code", "amount", "issuer_fee",
    "issuer_fee_sign", "compensation_amount", "compensation_sign", "request_id"]
AUTHORIZATION_COLUMNS = [
    "file_name", "line_no", "account_number", "card_last4", "processed_at", "amount",
    "currency_code", "merchant_code", "merchant_name", "status", "reject_reason", "mcc",
    "status_time", "request_id"]
