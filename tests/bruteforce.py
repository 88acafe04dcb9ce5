"""Plain-Python reference versions of the graph and mobility algorithms, for small test inputs."""

from __future__ import annotations

from collections import Counter, defaultdict, deque


def pagerank(vertices, edges, reset=0.15, rounds=10):
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    r = {v: 1.0 for v in vertices}
    for _ in range(rounds):
        nxt = {v: 0.0 for v in vertices}
        for s, ds in out.items():
            for d in ds:
                nxt[d] += r[s] / len(ds)
        r = {v: reset + (1 - reset) * nxt[v] for v in vertices}
    total = sum(r.values())
    return {v: x * len(vertices) / total for v, x in r.items()}


def personalized_pagerank(vertices, edges, source, reset=0.15, rounds=10):
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    r = {v: 0.0 for v in vertices}
    r[source] = 1.0
    for _ in range(rounds):
        nxt = {v: 0.0 for v in vertices}
        for s, ds in out.items():
            for d in ds:
                nxt[d] += r[s] / len(ds)
        r = {v: (1 - reset) * nxt[v] + (reset if v == source else 0.0) for v in vertices}
    total = sum(r.values())
    return {v: x / total for v, x in r.items() if x > 0}


def weak_components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def strong_components(vertices, edges):
    adj = defaultdict(list)
    radj = defaultdict(list)
    for s, d in edges:
        adj[s].append(d)
        radj[d].append(s)
    seen, order = set(), []
    for v in vertices:
        if v in seen:
            continue
        stack = [(v, iter(adj[v]))]
        seen.add(v)
        while stack:
            node, it = stack[-1]
            nxt = next(it, None)
            if nxt is None:
                order.append(node)
                stack.pop()
            elif nxt not in seen:
                seen.add(nxt)
                stack.append((nxt, iter(adj[nxt])))
    comp = {}
    for v in reversed(order):
        if v in comp:
            continue
        members, q = [], [v]
        comp[v] = None
        while q:
            x = q.pop()
            members.append(x)
            for y in radj[x]:
                if y not in comp:
                    comp[y] = None
                    q.append(y)
        m = min(members)
        for x in members:
            comp[x] = m
    return comp


def label_propagation(vertices, edges, rounds=5):
    lab = {v: v for v in vertices}
    for _ in range(rounds):
        votes = defaultdict(Counter)
        for s, d in edges:
            votes[d][lab[s]] += 1
            votes[s][lab[d]] += 1
        new = dict(lab)
        for v, c in votes.items():
            best = max(c.values())
            new[v] = min(k for k, n in c.items() if n == best)
        lab = new
    return lab


def undirected(edges):
    return {(min(s, d), max(s, d)) for s, d in edges if s != d}


def triangles(vertices, edges):
    und = undirected(edges)
    nb = defaultdict(set)
    for a, b in und:
        nb[a].add(b)
        nb[b].add(a)
    count = Counter()
    for a, b in und:
        for c in nb[a] & nb[b]:
            if c > b:
                for x in (a, b, c):
                    count[x] += 1
    return {v: count[v] for v in vertices}


def k_core(vertices, edges):
    und = undirected(edges)
    nb = defaultdict(set)
    for a, b in und:
        nb[a].add(b)
        nb[b].add(a)
    deg = {v: len(nb[v]) for v in vertices}
    core = {}
    alive = set(vertices)
    k = 0
    while alive:
        k = max(k, min(deg[v] for v in alive))
        q = [v for v in alive if deg[v] <= k]
        while q:
            v = q.pop()
            if v not in alive:
                continue
            alive.discard(v)
            core[v] = k
            for u in nb[v]:
                if u in alive:
                    deg[u] -= 1
                    if deg[u] <= k:
                        q.append(u)
    return core


def simple_cycles(edges, max_len):
    adj = defaultdict(set)
    for s, d in edges:
        if s != d:
            adj[s].add(d)
    out = set()

    def walk(start, path):
        last = path[-1]
        for n in adj[last]:
            if n == start and len(path) >= 2:
                out.add(tuple(path))
            elif n > start and n not in path and len(path) < max_len:
                walk(start, path + [n])

    for v in list(adj):
        walk(v, [v])
    return out


def bfs_paths(edges, a, b, max_len):
    adj = defaultdict(set)
    for s, d in edges:
        if s != d:
            adj[s].add(d)
    dist = {a: 0}
    q = deque([a])
    while q:
        x = q.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    if b not in dist or dist[b] > max_len:
        return set()
    D = dist[b]
    out = set()

    def walk(path):
        if len(path) - 1 == D:
            if path[-1] == b:
                out.add(tuple(path))
            return
        for y in adj[path[-1]]:
            if dist.get(y) == len(path):
                walk(path + [y])

    walk([a])
    return out


def hops_to(edges, targets):
    radj = defaultdict(set)
    verts = set()
    for s, d in edges:
        if s != d:
            radj[d].add(s)
            verts |= {s, d}
    out = {}
    for t in targets:
        if t not in verts:
            continue
        dist = {t: 0}
        q = deque([t])
        while q:
            x = q.popleft()
            for y in radj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    q.append(y)
        for v, h in dist.items():
            out[(v, t)] = h
    return out
