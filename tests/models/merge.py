def is_valid_change(change):
    has_after = change["after_id"] is not None and change["after_row"] is not None
    has_before = change["before_id"] is not None
    validity_by_type = {
        "INSERT": has_after,
        "INSERTONDUP": has_after,
        "UPDATE": has_after and has_before,
        "DELETE": has_before,
    }
    return validity_by_type.get(change["change_type"], False)


def deduplicate_and_sort_changes(changes):
    return [
        change
        for _, change in sorted(
            {
                record["seq"]: record for record in changes if is_valid_change(record)
            }.items()
        )
    ]


def is_key_change(change):
    return (
        change["change_type"] == "UPDATE" and change["before_id"] != change["after_id"]
    )


def steps(changes):
    for change in deduplicate_and_sort_changes(changes):
        if change["change_type"] == "DELETE" or is_key_change(change):
            yield change["seq"], "DELETE", change["before_id"], None
        if change["change_type"] != "DELETE":
            action = "INSERT" if is_key_change(change) else change["change_type"]
            yield change["seq"], action, change["after_id"], change["after_row"]


def _make_conflict_resolver(sign):
    def resolve(existing, incoming):
        prices = existing["price"], incoming["price"]
        return (
            incoming
            if None not in prices and sign * prices[1] > sign * prices[0]
            else existing
        )

    return resolve


INSERT_RULES = {
    "replace": lambda existing, incoming: incoming,
    "patch": lambda existing, incoming: {
        name: existing[name] if value is None else value
        for name, value in incoming.items()
    },
    "choose_bigger": _make_conflict_resolver(1),
    "choose_smaller": _make_conflict_resolver(-1),
    "ignore": lambda existing, incoming: existing,
    "error": lambda existing, incoming: existing,
}


def apply(table, changes, on_insert="replace", on_update="insert", on_delete="ignore"):
    """Apply changes sequentially to a table keyed by ID. Return the new table and any conflicts treated as errors."""
    table, errors = dict(table), []
    for seq, action, key, row in steps(changes):
        if action == "INSERT" and key in table:
            table[key] = INSERT_RULES.get(on_insert, on_insert)(table[key], row)
            errors += [(seq, key, "insert_present")] * (on_insert == "error")
        elif action == "UPDATE" and key not in table and on_update != "insert":
            errors += [(seq, key, "update_absent")] * (on_update == "error")
        elif action != "DELETE":
            table[key] = row
        elif table.pop(key, None) is None:
            errors += [(seq, key, "delete_absent")] * (on_delete == "error")
    return table, errors


def trace_changes(changes):
    sorted_changes = deduplicate_and_sort_changes(changes)
    lineage = []
    key_removals = [
        change
        for change in sorted_changes
        if is_key_change(change) or change["change_type"] == "DELETE"
    ]
    for index, first_change in enumerate(key_removals):
        if is_key_change(first_change):
            key = first_change["after_id"]
            hops = 1
            is_deleted = False
            end_seq = first_change["seq"]
            for later_change in key_removals[index + 1 :]:
                if later_change["before_id"] == key and not is_deleted:
                    is_deleted = not is_key_change(later_change)
                    end_seq = later_change["seq"]
                    key, hops = (
                        (key, hops)
                        if is_deleted
                        else (later_change["after_id"], hops + 1)
                    )
            lineage.append(
                (
                    first_change["seq"],
                    first_change["before_id"],
                    key,
                    hops,
                    is_deleted,
                    end_seq,
                )
            )
    return lineage
