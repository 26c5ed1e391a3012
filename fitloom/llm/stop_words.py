"""Lowercase stop words for English, French, German and Spanish."""

STOP_WORDS_BY_LANGUAGE = {
    "en": """a about after all also an and are as at be been but by can for from had has have he her his i if in into
        is it its more no not of on one or our she so than that the their there they this to was we were what when
        which who will with would you""",
    "fr": """à au aux avec ce ces cette comme dans de des du elle en est et il ils je la le les leur mais ne nous on
        ont ou par pas plus pour que qui sa se ses son sont sur un une vous""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich
        im in ist mit nach nicht noch oder sich sie sind um und von vor war wie wir wird zu zum zur""",
    "es": """a al como con de del el en es esta este fue ha la las le lo los más no o para pero por que se sin sobre
        son su sus un una y ya""",
}
STOP_WORDS = tuple(
    sorted(
        {word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()}
    )
)
