"""A plain, letter-by-letter Python version of the stemmer, used only as the
brute-force check of the staged Spark expressions."""

VOWELS = set("aeiou")

IRREGULAR = {
    "skies": "sky", "sky": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "news": "news", "innings": "inning", "inning": "inning", "outings": "outing",
    "outing": "outing", "cannings": "canning", "canning": "canning", "howe": "howe",
    "proceed": "proceed", "exceed": "exceed", "succeed": "succeed",
}


def consonant(w, i):
    if w[i] in VOWELS:
        return False
    if w[i] == "y":
        return True if i == 0 else not consonant(w, i - 1)
    return True


def measure(s):
    seq = "".join("c" if consonant(s, i) else "v" for i in range(len(s)))
    return seq.count("vc")


def has_vowel(s):
    return any(not consonant(s, i) for i in range(len(s)))


def double_c(w):
    return len(w) >= 2 and w[-1] == w[-2] and consonant(w, len(w) - 1)


def cvc(w):
    if len(w) >= 3 and consonant(w, len(w) - 3) and not consonant(w, len(w) - 2) \
            and consonant(w, len(w) - 1) and w[-1] not in "wxy":
        return True
    return len(w) == 2 and not consonant(w, 0) and consonant(w, 1)


def rules(w, table):
    for suffix, repl, cond in table:
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            return stem + repl if cond(stem) else w
    return w


def stem(word):
    if word in IRREGULAR:
        return IRREGULAR[word]
    if len(word) <= 2:
        return word
    w = word
    # 1a
    if w.endswith("ies") and len(w) == 4:
        w = w[:-3] + "ie"
    else:
        w = rules(w, [("sses", "ss", lambda s: True), ("ies", "i", lambda s: True),
                      ("ss", "ss", lambda s: True), ("s", "", lambda s: True)])
    # 1b
    if w.endswith("ied"):
        w = w[:-3] + ("ie" if len(w) == 4 else "i")
    elif w.endswith("eed"):
        if measure(w[:-3]) > 0:
            w = w[:-1]
    else:
        base = None
        for suf in ("ed", "ing"):
            if w.endswith(suf) and has_vowel(w[: -len(suf)]):
                base = w[: -len(suf)]
                break
        if base is not None:
            if base.endswith(("at", "bl", "iz")):
                w = base + "e"
            elif double_c(base):
                w = base[:-1] if base[-1] not in "lsz" else base
            elif measure(base) == 1 and cvc(base):
                w = base + "e"
            else:
                w = base
    # 1c
    if w.endswith("y") and len(w) > 2 and consonant(w, len(w) - 2):
        w = w[:-1] + "i"
    # 2
    if w.endswith("alli") and measure(w[:-4]) > 0:
        w = w[:-2]
    pos = lambda s: measure(s) > 0
    table2 = [(a, b, pos) for a, b in [
        ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
        ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
        ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
        ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
        ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"), ("fulli", "ful")]]
    w2 = w
    table2.append(("logi", "log", lambda s: measure(w2[:-3]) > 0))
    w = rules(w, table2)
    # 3
    w = rules(w, [(a, b, pos) for a, b in [
        ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
        ("ful", ""), ("ness", "")]])
    # 4
    gt1 = lambda s: measure(s) > 1
    table4 = []
    for suf in ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
                "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize"]:
        if suf == "ion":
            table4.append((suf, "", lambda s: measure(s) > 1 and s[-1:] in ("s", "t")))
        else:
            table4.append((suf, "", gt1))
    w = rules(w, table4)
    # 5a
    if w.endswith("e"):
        s = w[:-1]
        if measure(s) > 1 or (measure(s) == 1 and not cvc(s)):
            w = s
    # 5b
    if w.endswith("ll") and measure(w[:-1]) > 1:
        w = w[:-1]
    return w
