from collections import defaultdict
from datetime import datetime
from decimal import Decimal


def to_hex(data):
    return None if data is None else data.hex().upper()


def to_cell_text(value):
    """Format a typed value as the string stored in a cell."""
    if isinstance(value, float) and value and not 1e-3 <= abs(value) < 1e7:
        mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
        return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"
    if isinstance(value, datetime):
        return value.isoformat(" ", "seconds")
    return str(value).lower() if isinstance(value, bool) else str(value)


def split_table_name(name):
    return tuple(name.split(":", 1)) if ":" in name else ("default", name)


def get_column_key(cell):
    return (
        cell["namespace"],
        cell["table_name"],
        cell["row_key"],
        cell["family"],
        cell["qualifier"],
    )


def tombstone_masks_put(tombstone, put):
    same_column = tombstone["qualifier"] == put["qualifier"]
    return {
        "Delete": same_column and put["ts"] == tombstone["ts"],
        "DeleteColumn": same_column and put["ts"] <= tombstone["ts"],
        "DeleteFamilyVersion": put["ts"] == tombstone["ts"],
        "DeleteFamily": put["ts"] <= tombstone["ts"],
    }[tombstone["cell_type"]]


def flag_masked_puts(cells):
    """Return (put, is_masked) for each Put, in ascending (ts, seq, pos, value) order."""
    tombstones = defaultdict(list)
    for cell in cells:
        if cell["cell_type"] != "Put":
            tombstones[get_column_key(cell)[:4]].append(cell)
    puts = [cell for cell in cells if cell["cell_type"] == "Put"]
    puts.sort(key=lambda put: (put["ts"], put["seq"], put["pos"], put["value"]))
    return [
        (
            put,
            any(
                tombstone_masks_put(tombstone, put)
                for tombstone in tombstones[get_column_key(put)[:4]]
            ),
        )
        for put in puts
    ]


def get_latest_visible_puts(cells):
    return {
        get_column_key(put): put
        for put, is_masked in flag_masked_puts(cells)
        if not is_masked
    }


def build_current_view(cells):
    return [
        (
            namespace,
            table,
            to_hex(row_key),
            family,
            qualifier,
            put["ts"],
            to_hex(put["value"]),
        )
        for (
            namespace,
            table,
            row_key,
            family,
            qualifier,
        ), put in get_latest_visible_puts(cells).items()
    ]


def flatten_cells(entries):
    return [
        {
            **cell,
            "namespace": entry["namespace"],
            "table_name": entry["table_name"],
            "seq": entry["seq"],
            "pos": pos,
        }
        for entry in entries
        for pos, cell in enumerate(entry["cells"])
    ]


def get_retained_versions(cells, families, now):
    """Return (*column_key, ts, value, is_masked) for each version retained after compaction."""
    family_settings = {tuple(family[:3]): family[3:7] for family in families}
    versions = {
        (get_column_key(put), put["ts"]): (put["value"], is_masked)
        for put, is_masked in flag_masked_puts(cells)
    }
    retained, ranks = [], defaultdict(int)
    for (column_key, ts), (value, is_masked) in sorted(versions.items(), reverse=True):
        max_versions, min_versions, ttl, keep_deleted = family_settings.get(
            (*column_key[:2], column_key[3]), (1, 0, 2147483647, False)
        )
        ranks[column_key] += not is_masked
        is_expired = ttl != 2147483647 and ts < now - 1000 * ttl
        if (
            keep_deleted
            if is_masked
            else ranks[column_key] <= max_versions
            and (not is_expired or ranks[column_key] <= min_versions)
        ):
            retained.append((*column_key, ts, value, is_masked))
    return retained
