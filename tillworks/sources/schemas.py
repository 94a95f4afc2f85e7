"""Explicit schemas for all landing tables. Schema inference is not used.

Amounts and timestamps are kept as the raw strings the shop sent; each job applies its own parsing rules.
"""


def _string_fields_ddl(names: str) -> str:
    return ", ".join(f"{name} string" for name in names.split())


_ADDRESS_FIELDS = (
    "first_name last_name company address_1 address_2 city state postcode country"
)
BILLING_ADDRESS_FIELDS = (*_ADDRESS_FIELDS.split(), "email", "phone")

_SHIPPING_SCHEMA = f"struct<{_string_fields_ddl(_ADDRESS_FIELDS)}>"
_BILLING_SCHEMA = f"struct<{_string_fields_ddl(' '.join(BILLING_ADDRESS_FIELDS))}>"
_METADATA_SCHEMA = "array<struct<key string, value string>>"
_LINE_ITEM_SCHEMA = f"""struct<id bigint, name string, product_id bigint, variation_id bigint, sku string, quantity bigint,
    {_string_fields_ddl("price subtotal subtotal_tax total total_tax tax_class taxes")}, meta_data {_METADATA_SCHEMA}>"""

_ORDER_SCHEMA = f"""id bigint, number string, order_key string, customer_id bigint,
    {_string_fields_ddl("currency currency_symbol total total_tax discount_total shipping_total shipping_tax")},
    {_string_fields_ddl("payment_method payment_method_title created_via customer_ip_address customer_user_agent")},
    customer_note string, billing {_BILLING_SCHEMA}, shipping {_SHIPPING_SCHEMA}, line_items array<{_LINE_ITEM_SCHEMA}>,
    shipping_lines array<struct<id bigint, {_string_fields_ddl("method_id method_title total total_tax")}>>,
    coupon_lines array<struct<code string, discount string>>,
    {_string_fields_ddl("status date_created date_modified date_completed date_paid payment_url")}, meta_data {_METADATA_SCHEMA}"""

DOCUMENT_SCHEMAS = {
    "order_docs": _ORDER_SCHEMA,
    "subscription_docs": f"""{_ORDER_SCHEMA}, parent_id bigint, billing_interval bigint, billing_period string,
        {_string_fields_ddl("date_created_gmt start_date_gmt next_payment_date_gmt end_date_gmt")},
        {_string_fields_ddl("next_payment_gmt date_completed_gmt start_date next_payment_date end_date")}""",
    "customer_docs": f"""id bigint, {_string_fields_ddl("email role first_name last_name")}, billing {_BILLING_SCHEMA},
        {_string_fields_ddl("date_created date_modified last_order_date date_last_active")}""",
    "product_docs": f"""id bigint, {_string_fields_ddl("name status type sku price regular_price sale_price tax_class")},
        {_string_fields_ddl("date_created date_modified short_description stock_status")}, stock_quantity bigint,
        images array<struct<src string>>, attributes string""",
}
"""Schemas of the documents returned by the shop API."""

TABLE_SCHEMAS = {
    **{
        name: f"fetch_id bigint, fetched_at timestamp_ntz, {fields}"
        for name, fields in DOCUMENT_SCHEMAS.items()
    },
    "sku_rules": "rule_id bigint, rule_set string, label string, keyword string",
    "export_records": f"record_id bigint, {_string_fields_ddl('export_name file_name header_line record_line')}",
    "provider_responses": "response_id bigint, fetched_at timestamp_ntz, resource string, order_id bigint, body string",
    "order_costs": """order_id bigint, cost decimal(18,2), revenue decimal(18,2),
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "crm_contacts": """contact_id bigint, email string,
        field_values array<struct<id bigint, field int, value string>>, tag_ids array<int>""",
    "webhook_deliveries": f"""delivery_id bigint, received_at timestamp_ntz,
        {_string_fields_ddl("route content_type signature query_string body")},
        attempts array<struct<error_type string, elapsed_ms int>>, run_id bigint, log_lines array<string>""",
    "service_requests": f"""request_id bigint, requested_at timestamp_ntz, kind string,
        subscription_id bigint, order_id bigint, term string, status string, billing_interval bigint,
        {_string_fields_ddl("billing_period next_payment_date next_payment_time expiry_date expiry_time")},
        billing {_BILLING_SCHEMA}, shipping {_SHIPPING_SCHEMA},
        products array<struct<product_id bigint, quantity bigint, price string>>,
        shipping_lines array<struct<{_string_fields_ddl("method_id method_title total")}>>, shipment_date string""",
    "monitor_runs": f"""run_id bigint, started_at timestamp_ntz, {_string_fields_ddl("monitor environment hostname failure")},
        list_code int, required_names array<string>,
        hooks array<struct<id bigint, {_string_fields_ddl("name delivery_url status")}, retry_code int, retry_ms int>>,
        cpu_percent decimal(5,2), memory_percent decimal(5,2), disk_used bigint, disk_total bigint,
        network_latency int, extra_metrics {_METADATA_SCHEMA},
        probes array<struct<endpoint string, connected boolean, status_code int, response_ms int>>,
        reviewed_at timestamp_ntz""",
}
"""Schemas of the landing tables. Document tables have one row per fetch; a higher `fetch_id` means a later fetch."""

EVENT_TIME_COLUMNS = {
    "webhook_deliveries": "received_at",
    "service_requests": "requested_at",
    "monitor_runs": "started_at",
}
"""The event-time column of each event table."""
