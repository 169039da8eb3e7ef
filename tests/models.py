"""Plain-Python sequential models: one call, student or day at a time.

They restate the rules in the most literal way, so the bulk Spark jobs can be
checked against them on small inputs.
"""

from __future__ import annotations

import datetime as dt


def place(calls, stock):
    """calls: (seq, product_id, quantity) in any order; stock: product_id -> stock or None.

    Returns seq -> (status, stock_after) with the placement rules.
    """
    current = dict(stock)
    out = {}
    for seq, pid, qty in sorted(calls):
        if pid is None or pid not in current or current[pid] is None:
            out[seq] = ("invalid_product", None)
        elif qty is None:
            out[seq] = ("invalid_quantity", current[pid])
        elif current[pid] < qty:
            out[seq] = ("insufficient_stock", current[pid])
        else:
            current[pid] -= qty
            out[seq] = ("placed", current[pid])
    return out


def allocate(students, seats):
    """students: (student_id, gpa or None, choices or None); seats: subject_id -> seats or None."""
    left = {k: (v if v is not None else 0) for k, v in seats.items()}
    order = sorted(students, key=lambda s: (s[1] is None, -(s[1] or 0), s[0]))
    got = {}
    for sid, _gpa, choices in order:
        for subject in (choices or [])[:5]:
            if subject is not None and subject in left and left[subject] > 0:
                left[subject] -= 1
                got[sid] = subject
                break
    return got


def change_requests(allotments, requests):
    """allotments: [student, subject, is_valid]; requests: (student, subject, time)."""
    rows = [list(r) for r in allotments]
    todo = sorted({r for r in requests if r[1] is not None}, key=lambda r: (r[0], r[2], r[1]))
    for student, subject, _t in todo:
        active = [r for r in rows if r[0] == student and r[2] is True]
        if active and all(r[1] == subject for r in active):
            continue
        for r in active:
            r[2] = False
        rows.append([student, subject, True])
    return [tuple(r) for r in rows]


def _changed(row, image):
    return any(a is not None and b is not None and a != b for a, b in zip(row[1:4], image))


def type2_load(dim, images, day):
    """dim rows: (id, name, email, address, start, end, current); images: id -> (name, email, address)."""
    out = []
    still = set()
    for r in dim:
        r = list(r)
        if r[0] in images and r[6] is True:
            if _changed(r, images[r[0]]):
                r[5], r[6] = day, False
            else:
                still.add(r[0])
        out.append(tuple(r))
    for key, img in images.items():
        if key not in still:
            out.append((key, *img, day, None, True))
    return out


def daily_images(staging):
    """staging rows: (id, name, email, address, extracted_at); (day, id -> image) in date order."""
    for day in sorted({r[4].date() for r in staging}):
        rows = {}
        for r in staging:
            if r[4].date() == day:
                rows.setdefault(r[0], []).append(r)
        images = {}
        for key, rs in rows.items():
            top = max(r[4] for r in rs)
            distinct = {r[1:4] for r in rs if r[4] == top}
            if len(distinct) == 1:
                images[key] = distinct.pop()
        yield day, images


def replay(dim, staging):
    """One type 2 load per extract day."""
    for day, images in daily_images(staging):
        dim = type2_load(dim, images, day)
    return dim


def replay_type4(dim, staging):
    """dim rows: (id, name, email, address). The history rows (id, name, email, address, day) of daily loads."""
    history = []
    for day, images in daily_images(staging):
        history += [(*r, day) for r in dim if r[0] in images and _changed(r, images[r[0]])]
        known = {r[0] for r in dim}
        dim = [(r[0], *images.get(r[0], r[1:])) for r in dim] + [(k, *i) for k, i in images.items() if k not in known]
    return history


def replay_type6(dim, staging):
    """dim rows: (id, name, email, address, previous, start, end, current)."""
    for day, images in daily_images(staging):
        known, out = {r[0] for r in dim}, []
        for r in dim:
            if r[0] in images and r[7] is True and _changed(r, images[r[0]]):
                out += [(*r[:6], day, False), (r[0], *images[r[0]], r[3], day, None, True)]
            else:
                out.append(r)
        dim = out + [(k, *i, None, day, None, True) for k, i in images.items() if k not in known]
    return dim


def as_date(value: str) -> dt.date:
    return dt.date.fromisoformat(value)


def update(lines, calls, stock):
    """lines: [line_id, order_id, product_id, quantity, price, discount]; calls:
    (seq, order_id, product_id, quantity, price, discount); stock: product_id -> stock or None.

    Returns (seq -> status, final lines by id, final stock).
    """
    rows = {r[0]: list(r) for r in lines}
    stock = dict(stock)
    status = {}
    for seq, oid, pid, qty, price, disc in sorted(calls):
        held = [r for r in rows.values() if r[1] == oid and r[2] == pid]
        if oid is None or pid is None or not held:
            status[seq] = "not_found"
        elif len(held) >= 2:
            status[seq] = "duplicate_line"
        elif held[0][3] is None:
            status[seq] = "not_found"
        else:
            r = held[0]
            new_q = qty if qty is not None else r[3]
            if pid in stock and stock[pid] is not None:
                stock[pid] += r[3] - new_q
            r[3] = new_q
            r[4] = price if price is not None else r[4]
            r[5] = disc if disc is not None else r[5]
            status[seq] = "updated"
    return status, {k: tuple(v) for k, v in rows.items()}, stock


def order_desk(actions, headers, lines, products):
    """actions: (seq, action, order, product, price, quantity, discount); headers: order ids;
    lines: (id, order, product, quantity, price, discount); products: id -> (stock or None, list price).

    Returns seq -> (action, status), the states of all lines as (order, product, quantity, price, discount,
    from_seq, to_seq, ended_by), the headers left and product -> stock.
    """
    held = [[*line[1:], None] for line in lines]
    headers, stock = set(headers), {p: s for p, (s, _) in products.items()}
    status, states = {}, []

    def end(line, seq, action):
        states.append((*line, seq, action))

    for seq, action, oid, pid, price, quantity, discount in sorted(actions, key=lambda a: a[0]):
        pair = [x for x in held if None not in (oid, pid) and x[0] == oid and x[1] == pid]
        if action == "place":
            if stock.get(pid) is None:
                result = "invalid_product"
            elif quantity is None:
                result = "invalid_quantity"
            elif stock[pid] < quantity:
                result = "insufficient_stock"
            else:
                result = "placed"
                stock[pid] -= quantity
                held.append([oid, pid, quantity, products[pid][1] if price is None else price, discount, seq])
        elif action == "update":
            if len(pair) > 1:
                result = "duplicate_line"
            elif not pair or pair[0][2] is None:
                result = "not_found"
            else:
                result, line = "updated", pair[0]
                end(line, seq, action)
                new = [old if x is None else x for x, old in zip((quantity, price, discount), line[2:5])]
                if stock.get(pid) is not None:
                    stock[pid] += line[2] - new[0]
                line[2:] = [*new, seq]
        elif action in ("delete_line", "cancel_order"):
            gone = pair if action == "delete_line" else [x for x in held if oid in headers and x[0] == oid]
            found = bool(pair) if action == "delete_line" else oid in headers
            result = {"delete_line": "deleted", "cancel_order": "cancelled"}[action] if found else "not_found"
            for line in gone:
                end(line, seq, action)
            held = [x for x in held if not any(x is y for y in gone)]
            if action == "cancel_order":
                headers.discard(oid)
        elif action == "lookup":
            result = "found" if oid is not None and any(x[0] == oid for x in held) else "not_found"
        else:
            continue
        status[seq] = (action, result)
    for line in held:
        end(line, None, None)
    return status, states, headers, stock
