"""Seed lexicon and deobfuscation tables for the toxicity scorer."""

# English insults and abuse by severity. A trailing * matches any word suffix.
_TERMS_BY_WEIGHT = {
    1.0: """
        asshole*, bastard*, bitch*, cretin*, cunt*, dickhead*, dipshit*, douchebag*, dumbass*,
        fuck*, halfwit*, idiot*, imbecile*, jackass*, moron, moronic, morons, motherfuck*, scum,
        scumbag*, shithead*, slut, sluts, twat, twats, wanker*, whore, whores, drop dead,
        go to hell, i will kill you, kill yourself, nobody likes you, piece of shit, waste of oxygen
    """,
    0.7: """
        bullshit, dimwit*, jerk, jerks, loser, losers, lowlife*, pathetic, prick, shit, shitty,
        stupid, worthless, i hate you, piss off, screw you, shut up, you suck
    """,
    0.4: """
        clown, clowns, coward, crap, creep, disgusting, dumb, filth, fool, fools, freak, garbage,
        liar, trash, ugly, useless, vermin, vile
    """,
}

SEED_TERMS = {
    term.strip(): weight
    for weight, terms in _TERMS_BY_WEIGHT.items()
    for term in terms.split(",")
}

# Allowlist of harmless phrases that contain a lexicon term.
EXCEPTIONS = (
    "bastard file",
    "bastard sword",
    "circus clown",
    "clean and jerk",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "loser bracket",
    "pathetic fallacy",
    "pin prick",
    "pond scum",
    "scope creep",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "ugly duckling",
)

# Maps each ASCII letter to the digits and Cyrillic, Greek and rare Latin letters that resemble it.
HOMOGLYPHS = {
    "a": "4аАαΑɑ",
    "b": "8ВΒЬ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "3еЕΕε",
    "g": "9ɡ",
    "h": "һНΗ",
    "i": "1іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "Νη",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "s": "5ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Symbols treated as letters inside a word and as punctuation elsewhere.
SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i"}
