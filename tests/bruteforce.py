"""Plain-Python versions of the sequential stock decisions, for checking the Spark fold."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from tests.util import duck


def _rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def place_orders(data_dir: str, by_arrival: bool = False) -> dict[int, tuple]:
    con = duck(data_dir)
    products = {r["product_id"]: r for r in _rows(con, "SELECT * FROM products")}
    customers = {r["customer_id"] for r in _rows(con, "SELECT customer_id FROM customers")}
    next_order = _rows(con, "SELECT coalesce(max(order_id), 0) + 1 AS n FROM shop_orders")[0]["n"]
    order = "request_id" if by_arrival else "request_ts, request_id"
    reqs = _rows(con, f"SELECT DISTINCT * FROM order_requests ORDER BY {order}")
    stock = {pid: p["stock_qty"] for pid, p in products.items()}
    out = {}
    for r in reqs:
        p = products.get(r["product_id"])
        q = r["quantity"]
        if p is None or p["is_active"] is not True or p["price"] is None:
            out[r["request_id"]] = ("product_unavailable", None, None, None)
        elif q is None or q <= 0:
            out[r["request_id"]] = ("invalid_quantity", None, None, None)
        elif r["customer_id"] is None or r["customer_id"] not in customers:
            out[r["request_id"]] = ("unknown_customer", None, None, None)
        elif stock[p["product_id"]] is None or q > stock[p["product_id"]]:
            out[r["request_id"]] = ("insufficient_stock", None, None, None)
        else:
            stock[p["product_id"]] -= q
            out[r["request_id"]] = ("placed", next_order, p["price"] * Decimal(q),
                                    stock[p["product_id"]])
            next_order += 1
    return out


def deduct_stock(data_dir: str) -> dict[int, tuple]:
    con = duck(data_dir)
    products = {r["product_id"]: r for r in _rows(con, "SELECT * FROM products")}
    reqs = _rows(con, "SELECT DISTINCT * FROM stock_changes ORDER BY request_ts, request_id")
    stock = {pid: p["stock_qty"] for pid, p in products.items()}
    out = {}
    for r in reqs:
        pid, v = r["product_id"], r["value"]
        if pid is None or pid not in products:
            out[r["request_id"]] = ("unknown_product", None)
        elif v is None or stock[pid] is None:
            out[r["request_id"]] = ("invalid_value", None)
        elif stock[pid] - v < 0:
            out[r["request_id"]] = ("negative_stock", None)
        else:
            stock[pid] -= v
            out[r["request_id"]] = ("deducted", stock[pid])
    return out


def stock_timeline(data_dir: str, with_deactivations: bool = False) -> dict[int, tuple]:
    """Placements and stock settings merged per product in (request_ts, request_id) order.

    With deactivations, a product deactivated by a removal request is unavailable after it.
    """
    con = duck(data_dir)
    off = {}
    if with_deactivations:
        for pid, ts, rid in con.execute("""
                SELECT product_id, request_ts, request_id FROM removal_requests
                WHERE lower(rtrim(action)) = 'deactivate_product'
                  AND product_id IN (SELECT product_id FROM products)""").fetchall():
            off[pid] = min(off.get(pid, (ts, rid)), (ts, rid))
    products = {r["product_id"]: r for r in _rows(con, "SELECT * FROM products")}
    customers = {r["customer_id"] for r in _rows(con, "SELECT customer_id FROM customers")}
    events = ([("order", r) for r in _rows(con, "SELECT DISTINCT * FROM order_requests")]
              + [("set", r) for r in _rows(con, "SELECT DISTINCT * FROM stock_changes")])
    events.sort(key=lambda e: (e[1]["request_ts"], e[0] == "order", e[1]["request_id"]))
    stock = {pid: p["stock_qty"] for pid, p in products.items()}
    out = {}
    for kind, r in events:
        pid = r["product_id"]
        if kind == "set":
            if pid in products and r["value"] is not None and r["value"] >= 0:
                stock[pid] = r["value"]
            continue
        p = products.get(pid)
        q = r["quantity"]
        if (p is None or p["is_active"] is not True or p["price"] is None
                or (pid in off and (r["request_ts"], r["request_id"]) > off[pid])):
            out[r["request_id"]] = ("product_unavailable", None)
        elif q is None or q <= 0:
            out[r["request_id"]] = ("invalid_quantity", None)
        elif r["customer_id"] is None or r["customer_id"] not in customers:
            out[r["request_id"]] = ("unknown_customer", None)
        elif stock[pid] is None or q > stock[pid]:
            out[r["request_id"]] = ("insufficient_stock", None)
        else:
            stock[pid] -= q
            out[r["request_id"]] = ("placed", stock[pid])
    return out


def stock_ledger(data_dir: str) -> dict[int, tuple]:
    """(units placed, restocked, deductions, closing stock) per product, event by event."""
    con = duck(data_dir)
    stock = dict(con.execute("SELECT product_id, stock_qty FROM products").fetchall())
    sums = {pid: [0, 0, 0] for pid in stock}
    placed = stock_timeline(data_dir, with_deactivations=True)
    events = con.execute("""
        SELECT request_ts, 0 AS kind, request_id, product_id, value FROM (SELECT DISTINCT * FROM stock_changes)
        UNION ALL
        SELECT request_ts, 1, request_id, product_id, quantity FROM (SELECT DISTINCT * FROM order_requests)
        ORDER BY 1, 2, 3""").fetchall()
    for _, kind, request, pid, amount in events:
        if kind == 1 and placed[request][0] == "placed":
            sums[pid][0] += amount
            stock[pid] -= amount
        elif kind == 0 and pid in stock and amount is not None and amount >= 0:
            change = amount - (stock[pid] or 0)
            sums[pid][1 if change > 0 else 2] += abs(change)
            stock[pid] = amount
    return {pid: (*sums[pid], stock[pid]) for pid in stock}


class StoreLoop:
    """A store in plain dictionaries that takes one request at a time, as a cashier would."""

    VALID = {"pending", "processing", "shipped", "delivered", "cancelled"}

    def __init__(self, data_dir: str):
        self.con = duck(data_dir)
        table = lambda name: _rows(self.con, f"SELECT DISTINCT * FROM {name}")
        self.customers = {r["customer_id"]: r["is_active"] for r in table("customers")}
        self.products = {r["product_id"]: r for r in table("products")}
        self.orders = {r["order_id"]: r for r in table("shop_orders")}
        self.ordered = {r["customer_id"] for r in self.orders.values()}
        self.reviewed = {r["customer_id"] for r in table("reviews")}
        self.lines: dict = {}
        for r in table("order_items"):
            self.lines.setdefault(r["order_id"], []).append(r)
        self.next_order = max(self.orders) + 1
        self.alerts: list[tuple] = []
        self.outcomes: dict[tuple, str] = {}

    def feed(self, name: str) -> list[dict]:
        return _rows(self.con, f"SELECT DISTINCT * FROM {name} ORDER BY request_ts, request_id")

    def alert(self, product: dict, at) -> None:
        if product["stock_qty"] is not None and product["stock_qty"] < 5:
            self.alerts.append((product["product_id"], product["stock_qty"], at))

    def stock_changes(self, r: dict) -> None:
        product = self.products.get(r["product_id"])
        if product and r["value"] is not None and r["value"] >= 0:
            product["stock_qty"] = r["value"]
            self.alert(product, r["request_ts"])

    def deactivations(self, r: dict) -> None:
        action = r["action"].rstrip(" ").lower()
        if action == "deactivate_customer" and r["customer_id"] in self.customers:
            self.customers[r["customer_id"]] = False
        elif action == "deactivate_product" and r["product_id"] in self.products:
            self.products[r["product_id"]]["is_active"] = False
            self.alert(self.products[r["product_id"]], r["request_ts"])

    def deletes(self, r: dict) -> None:
        customer = r["customer_id"]
        if r["action"].rstrip(" ").lower() != "delete_customer":
            return
        outcome = ("not_found" if customer not in self.customers else "has_orders" if customer in self.ordered
                   else "has_reviews" if customer in self.reviewed else "deleted")
        self.outcomes["delete", r["request_id"]] = outcome
        if outcome == "deleted":
            del self.customers[customer]

    def removal_requests(self, r: dict) -> None:
        self.deactivations(r)
        self.deletes(r)

    def order_requests(self, r: dict) -> None:
        product, quantity = self.products.get(r["product_id"]), r["quantity"]
        if product is None or product["is_active"] is not True or product["price"] is None:
            outcome = "product_unavailable"
        elif quantity is None or quantity <= 0:
            outcome = "invalid_quantity"
        elif r["customer_id"] not in self.customers:
            outcome = "unknown_customer"
        elif product["stock_qty"] is None or quantity > product["stock_qty"]:
            outcome = "insufficient_stock"
        else:
            outcome = "placed"
            product["stock_qty"] -= quantity
            self.alert(product, r["request_ts"])
            self.orders[self.next_order] = {
                "order_id": self.next_order, "customer_id": r["customer_id"], "order_date": r["request_ts"],
                "status": "Pending", "total_amount": product["price"] * quantity}
            # Lines may have named this order before it existed.
            self.lines.setdefault(self.next_order, []).append({
                "product_id": r["product_id"], "quantity": quantity, "unit_price": product["price"], "discount": Decimal(0)})
            self.ordered.add(r["customer_id"])
            self.next_order += 1
        self.outcomes["order", r["request_id"]] = outcome

    def incoming_items(self, r: dict) -> None:
        if (r["order_id"] not in self.orders or r["product_id"] not in self.products or (r["quantity"] or 0) <= 0
                or r["unit_price"] is None or r["unit_price"] < 0
                or r["discount"] is not None and not 0 <= r["discount"] <= 100):
            return
        lines = self.lines.setdefault(r["order_id"], [])
        lines.append(r)
        total = sum((line["quantity"] * line["unit_price"] * (1 - line["discount"] / 100) for line in lines
                     if None not in (line["quantity"], line["unit_price"], line["discount"])), Decimal(0))
        self.orders[r["order_id"]]["total_amount"] = total.quantize(Decimal("0.01"), ROUND_HALF_UP)

    def status_updates(self, r: dict) -> None:
        if r["order_id"] in self.orders and r["new_status"] and r["new_status"].rstrip(" ").lower() in self.VALID:
            self.orders[r["order_id"]]["status"] = r["new_status"]

    def run(self, *feeds: str) -> None:
        """All requests of the feeds together, in time order."""
        requests = [(r["request_ts"], r["request_id"], k, feed, r) for k, feed in enumerate(feeds) for r in
                    self.feed("removal_requests" if feed in ("deactivations", "deletes") else feed)]
        for *_, feed, r in sorted(requests, key=lambda request: request[:3]):
            getattr(self, feed)(r)

    def tiers(self) -> dict[int, tuple]:
        """(spend, tier) of every customer from orders that were not cancelled."""
        spent = dict.fromkeys(self.customers, Decimal(0))
        for order in self.orders.values():
            status = order["status"]
            if order["customer_id"] in spent and status is not None and status.rstrip(" ").lower() != "cancelled":
                spent[order["customer_id"]] += order["total_amount"] or 0
        return {c: (s, "Platinum" if s >= 2000 else "Gold" if s >= 1000 else "Silver" if s >= 500 else "Bronze")
                for c, s in spent.items()}
