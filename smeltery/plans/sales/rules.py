"""Data quality and fraud rules for the sales layers."""

from smeltery.operators.expectations import Action, Rule

# Expectations for silver and gold sales, and the condition for copying a sale to the fraud table.
SILVER_RULES = (
    Rule("valid_customer", "customer_id IS NOT NULL", Action.DROP),
    Rule("valid_product", "product_id IS NOT NULL", Action.DROP),
    Rule("valid_price", "price > 0", Action.DROP),
    Rule("valid_quantity", "quantity > 0", Action.DROP),
    Rule("valid_date", "order_date IS NOT NULL", Action.DROP),
    Rule("unique_order", "order_id IS NOT NULL", Action.MONITOR),
)
VALID_REVENUE = Rule("valid_revenue", "total_value >= 0", Action.FAIL)
HIGH_VALUE_MONITOR = Rule(
    "suspicious_high_value", "total_value < 10000", Action.MONITOR
)
HIGH_QUANTITY_MONITOR = Rule("suspicious_quantity", "quantity < 100", Action.MONITOR)
GOLD_RULES = (VALID_REVENUE, HIGH_VALUE_MONITOR, HIGH_QUANTITY_MONITOR)
FRAUD_CONDITION = "quantity > 100 OR price > 10000"
