"""Plain-Python restatements of report rules, for brute-force checks on small tables."""

from __future__ import annotations

from collections import defaultdict

import regex

TOKEN = regex.compile(r"[#@]?[\p{L}\p{N}_]+")


def tokens(text):
    return TOKEN.findall(text.lower()) if text is not None else []


def posts(decoded_rows):
    return [r for r in decoded_rows if r.id != 0]


def latest_screen_names(decoded_rows):
    best = {}
    for r in posts(decoded_rows):
        if r.user_id is None:
            continue
        key = (r.received_at, r.msg_id)
        if r.user_id not in best or key > best[r.user_id][0]:
            best[r.user_id] = (key, r.screen_name)
    return {u: s for u, (_, s) in best.items()}


def mention_edges(decoded_rows):
    by_name = defaultdict(set)
    for user, name in latest_screen_names(decoded_rows).items():
        if name is not None:
            by_name[name.lower()].add(user)
    edges = set()
    for r in posts(decoded_rows):
        if r.user_id is None:
            continue
        for t in tokens(r.text):
            if t.startswith("@"):
                for dst in by_name.get(t[1:], ()):
                    if dst != r.user_id:
                        edges.add((r.user_id, dst))
    return edges


def components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def pagerank(edges, d=0.85, iters=2000):
    import numpy as np
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(list)
    for a, b in edges:
        out[idx[a]].append(idx[b])
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.zeros(n)
        dangling = 0.0
        for i in range(n):
            if out[i]:
                share = r[i] / len(out[i])
                for j in out[i]:
                    new[j] += share
            else:
                dangling += r[i]
        new = (1 - d) / n + d * (new + dangling / n)
        if np.abs(new - r).sum() < 1e-15:
            r = new
            break
        r = new
    return {nodes[i]: r[i] for i in range(n)}
