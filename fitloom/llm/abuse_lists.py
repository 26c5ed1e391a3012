"""Seed lexicons and regex patterns for abusive language in English, French, German and Spanish.

Terms are lowercase. A trailing ``*`` is a wildcard that matches any word with that prefix.
"""

LEXICONS = {
    "insults": """idiot* moron* imbecile* cretin* stupid dumb dumbass loser losers fool fools clown jerk
        abruti* crétin* débile imbécile* dummkopf trottel depp vollidiot* estúpid* imbécil gilipollas""",
    "contempt": """scum scumbag* trash garbage filth vermin parasite parasites subhuman worthless
        ordure ordures vermine racaille abschaum gesindel ungeziefer escoria basura""",
    "disgust": """disgusting pathetic repulsive revolting despicable vile
        dégoûtant* minable minables widerlich* erbärmlich* asqueros* patético patética""",
    "profanity": """fuck* motherfuck* shit shitty bullshit bitch* asshole* bastard* cunt*
        merde putain connard* salope* scheiß* arschloch* wichser mierda puta cabrón joder""",
}
# The combined lexicon catches texts that mix several categories of abuse, even if no single category is frequent.
LEXICONS["any_abuse"] = " ".join(LEXICONS.values())

# RE2 patterns, matched against the lowercased text.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|stupid|worthless|pathetic|disgrace)",
    "threats": r"\b(?:i|we)(?:'ll| will| am going to| are going to) (?:kill|hurt|destroy|beat) you\b",
    "wishes_of_harm": r"\b(?:kill yourself|go to hell|drop dead|hope you die|(?:should|deserves? to) die)\b",
    "dismissals": r"\b(?:shut up|get lost|nobody (?:likes|wants) you|ta gueule|halt die klappe)\b",
    "masked_profanity": r"\b(?:f[*@#]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|[1!]d[i1!][o0]t|m0r[o0]n)",
}
