"""Reference conversation repair for testing the operator: a simple search over edit sequences."""

import hashlib
import heapq
import re
from collections import Counter, defaultdict
from itertools import pairwise

from zonecover.llm.conversation_grammar import Costs


def detect_faults(messages: list[tuple[str, str]]) -> list[str | None]:
    def detect_fault(index: int) -> str | None:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", messages[index][1])
        if not non_whitespace:
            return "blank"
        if messages[index] in messages[:index]:
            return "duplicate"
        return None if non_whitespace[-1] in ".!?" else "truncated"

    return list(map(detect_fault, range(len(messages))))


def find_min_cost_repair(
    messages: list[tuple[str, str]], costs: Costs
) -> tuple[int, str, tuple]:
    """Return ``(cost, audit, repaired messages)``, expanding candidates by cost, then audit."""
    faults = detect_faults(messages)
    frontier = [(0, "", 0, ())]
    visit_counts = Counter()
    while True:
        cost, audit, pos, repaired = heapq.heappop(frontier)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if pos == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or visit_counts[pos, initials[-1:]] == 8
        ):
            continue
        visit_counts[pos, initials[-1:]] += 1
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(messages):
            edits.append((costs.delete, "D", 1, []))
        if pos < len(messages) and faults[pos] in (None, "truncated"):
            penalty, text = costs.truncated if faults[pos] else 0, messages[pos][1]
            edits.append((penalty, "K", 1, [messages[pos]]))
            edits += [
                (costs.rerole + penalty, "R", 1, [(r, text)])
                for r in ("user", "assistant")
            ]
        for edit_cost, op, consumed, added in edits:
            heapq.heappush(
                frontier,
                (cost + edit_cost, audit + op, pos + consumed, (*repaired, *added)),
            )


def expected_summaries(rows: list[tuple], costs: Costs = Costs()) -> list[dict]:
    """Return the expected ``summarize_repairs`` output for ``(conv_id, turn, role, text)`` rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return [
        summarize_conversation(conv_id, sorted(turns), costs)
        for conv_id, turns in conversations.items()
    ]


def summarize_conversation(
    conv_id: int | None, rows: list[tuple], costs: Costs = Costs()
) -> dict:
    messages = [row[2:] for row in rows]
    turns = {row[1] for row in rows if row[0]}
    cost, audit, repaired = find_min_cost_repair(messages, costs)
    fault_counts = Counter(detect_faults(messages))
    initials = [role[:1] for role, _ in messages]
    return {
        "conv_id": conv_id,
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{fault: fault_counts[fault] for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(
            "\n".join(map(":".join, repaired)).encode()
        ).hexdigest(),
    }
