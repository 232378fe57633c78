"""A plain sequential model of one form session per session_id, for checking the replay."""

from __future__ import annotations

PY_WS = set(chr(c) for c in list(range(0x09, 0x0E)) + list(range(0x1C, 0x21)) + [0x85, 0xA0, 0x1680]
            + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def blank(s):
    return s is None or all(ch in PY_WS for ch in s)


def run_sessions(events, customers, fee_pairs, default_customer):
    """events: iterable of dicts. Returns (outcomes, pending, state) with plain Python loops."""
    seen = {}
    for e in events:
        seen[e["event_seq"]] = e
    by_session = {}
    for e in sorted(seen.values(), key=lambda e: e["event_seq"]):
        by_session.setdefault(e["session_id"], []).append(e)
    outcomes, pending_out, state = {}, {}, {}
    for sid, evs in by_session.items():
        hdr = (default_customer, "", "SPD")
        notes, file_name, pending = "", None, []
        n_sub = n_acc = 0
        for e in evs:
            k = e["kind"]
            if k == "set_header":
                if e["customer"] in customers and e["carrier_type"] in ("SPD", "LTL"):
                    hdr = (e["customer"], e["reference_number"], e["carrier_type"])
            elif k == "set_notes":
                notes = e["notes"] if e["notes"] is not None else ""
            elif k == "set_file":
                file_name = e["file_name"] if e["file_name"] else None
            elif k == "add_fee":
                q = e["quantity"]
                if (e["department"], e["fee_type"]) in fee_pairs and q is not None and q >= 1:
                    pending.append(e)
            elif k == "submit":
                n_sub += 1
                if blank(hdr[1]):
                    outcomes[e["event_seq"]] = ("REFERENCE_REQUIRED", 0, None)
                elif not pending:
                    outcomes[e["event_seq"]] = ("NO_FEES", 0, None)
                else:
                    n_acc += 1
                    outcomes[e["event_seq"]] = ("ACCEPTED", len(pending), (hdr, notes, file_name, list(pending), e))
                    pending = []
        pending_out[sid] = pending
        state[sid] = dict(hdr=hdr, notes=notes, file_name=file_name, n_pending=len(pending),
                          last_seq=evs[-1]["event_seq"], n_submits=n_sub, n_accepted=n_acc)
    return outcomes, pending_out, state
