"""Common given names by script and gender, titles, and stems and suffixes for synthetic surnames."""

from __future__ import annotations

import unicodedata

# Names that are also common words (Will, Grace, Mark, Rosa) are excluded.
GIVEN_NAMES = {
    (
        "LATIN",
        "f",
    ): """
        alice amanda amelia angela anna barbara beatriz birgit brigitte carmen caroline catherine charlotte chloé
        christine claire claudia cristina deborah dorothy elena elizabeth emily emma fatima francesca françoise
        gabriela giulia hannah helen helga ingrid isabel isabelle jane jennifer jessica joanna julia julie karen
        katharina laura linda lisa lucía lucy margaret maria marie marta mary maría melissa michelle monika nancy
        natalia nathalie nicole olivia patricia paula petra priya rachel rebecca sabine samantha sandra sarah
        silvia sofia sophie stephanie susan susanne sylvie teresa ursula valentina
        """.split(),
    (
        "LATIN",
        "m",
    ): """
        ahmed alejandro alexander andreas andrew anthony antonio benjamin brian carlos charles christopher daniel
        david diego dieter edward eric fernando francisco françois george giovanni giuseppe guillaume hans henry
        jacob jacques james jason javier jeffrey john jonathan jorge joseph joshua josé juan jürgen kenneth kevin
        klaus lucas luis manuel marco matthew matthias michael michel miguel mohammed nicolas oliver pablo patrick
        paul pedro peter philippe pierre rafael rahul richard robert samuel sergio stefan stephen steven thomas
        timothy william wolfgang
        """.split(),
    (
        "CYRILLIC",
        "f",
    ): """
        александра алина анастасия анна валентина галина дарья екатерина елена ирина ксения людмила марина мария
        наталья оксана ольга полина светлана татьяна юлия
        """.split(),
    (
        "CYRILLIC",
        "m",
    ): """
        александр алексей андрей борис василий виктор владимир дмитрий евгений иван игорь константин максим
        михаил николай олег павел пётр сергей юрий
        """.split(),
    (
        "GREEK",
        "f",
    ): "αγγελική αικατερίνη άννα βασιλική δήμητρα ελένη ιωάννα κατερίνα μαρία χριστίνα".split(),
    (
        "GREEK",
        "m",
    ): "αλέξανδρος ανδρέας βασίλης γιάννης γιώργος δημήτρης κώστας μιχάλης νίκος παναγιώτης".split(),
    ("CJK", "f"): list("芳娜敏静丽艳娟霞燕玲婷雪琳颖慧莉"),
    ("CJK", "m"): list("伟强磊军勇杰涛超刚辉鹏斌浩凯健峰"),
}
GENDERS = {name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names}

# Titles that indicate a name, mapped to the gender they imply. Chinese titles follow the name.
TITLES = {
    **dict.fromkeys(
        "Mr Sir Herr Herrn Monsieur Señor Sr Signor господин Господин κύριος".split(),
        "m",
    ),
    **dict.fromkeys(
        "Mrs Ms Frau Madame Mme Mlle Señora Sra Srta Signora госпожа Госпожа κυρία".split(),
        "f",
    ),
    **dict.fromkeys("Dr Prof Professor".split(), ""),
}
CJK_TITLES = {"先生": "m", "女士": "f", "小姐": "f"}
CJK_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑梁谢宋唐许韩冯邓曹彭"

# Capitalised words that are not part of a person's name: sentence starters and head words of other named entities.
COMMON_WORDS = frozenset("""
    a about after all also an and any are as ask at because before both but by call can contact dear do each every for
    from had has have he hello her here hi his how however i if in is it its just let many meet more most my new no not
    note now of on one only or other our please regards see she since so some such thank thanks that the their then
    there these they this those to today two under use was we were what when where which while who why with yes
    yesterday you your
    am auf aus das dem den der des die ein eine er es für ich ihr ihre im mein meine mit sein seine sie und von wir zu
    au avec ce con dans del el elle en et il la las le les los nous para por pour sur un una une y
    """.split())
NON_PERSON_WORDS = frozenset("""
    monday tuesday wednesday thursday friday saturday sunday january february march july september october november
    december north south east west united states kingdom republic city county island lake river mount san santa saint
    street avenue road boulevard lane drive terrace square park bridge airport station hotel hospital church museum
    avenida calle paseo plaza rue straße allee
    school college university institute bank company group inc ltd corp gmbh council court office agency center centre
    day prize award act law general public national international open free software source code data system systems
    service services license licence commons copyright rights version standard chapter section figure table
    """.split())
# English and German noun and adjective suffixes that rarely occur in names.
NON_PERSON_SUFFIXES = tuple(
    "tion tions sion ment ments ness ity ics ical ional ology ware tive able ious ting ning heit keit".split()
)

# Context words that precede a person, precede a thing or place, or follow a person.
WORDS_BEFORE_PERSON = frozenset(
    "ask asked author by cc contact dear hello hi met named regards signed thanks told".split()
)
WORDS_BEFORE_NON_PERSON = frozenset("a an at in near see the this".split())
WORDS_AFTER_PERSON = frozenset("""
    's ’s added and arrived asked called came died explained from had has is joined left lives met paid replied said
    says sent signed spoke told visited was went who will works wrote
    """.split())

# A synthetic surname consists of one or more stems and a suffix.
SURNAME_STEMS = {
    "LATIN": "al bar bel bran cal car dal dor fal fen gar hal kel lan lor mar mel nor pel ral sel tor val wes".split(),
    "CYRILLIC": "бел вол гор дуб жар зим кол лес мир нов пол руд сав тих фед шум".split(),
    "GREEK": "βαλ γαλ δημ ζαφ καλ λαμπ μαρκ νικ παπ σταθ τριαντ χατζ".split(),
    "CJK": list(CJK_SURNAMES),
}
SURNAME_SUFFIXES = {
    "LATIN": "berg by den ero ez field ford ier ini ley mann mont sen son ton wood".split(),
    "CYRILLIC": "енко ук ич ян".split(),
    "GREEK": ["ογλου"],
    "CJK": [""],
}

# Gendered surname suffixes, as (masculine, feminine) pairs.
GENDERED_SUFFIXES = (
    ("ский", "ская"),
    ("ов", "ова"),
    ("ев", "ева"),
    ("ин", "ина"),
    ("όπουλος", "οπούλου"),
    ("άκης", "άκη"),
    ("ίδης", "ίδου"),
)


def get_unicode_script(character: str) -> str:
    """Return the first word of a character's Unicode name, such as LATIN, CYRILLIC or CJK."""
    return unicodedata.name(character, "").partition(" ")[0]


def normalize_surname(surname: str) -> tuple[str, str]:
    """Return the canonical (masculine) form of a lowercase surname and the gender its suffix implies, if any."""
    for masculine, feminine in GENDERED_SUFFIXES:
        if surname.endswith(feminine):
            return surname.removesuffix(feminine) + masculine, "f"
        if surname.endswith(masculine):
            return surname, "m"
    return surname, ""


def feminize_surname(surname: str) -> str:
    """Return the feminine form of a canonical surname, reversing :func:`normalize_surname`."""
    for masculine, feminine in GENDERED_SUFFIXES:
        if surname.endswith(masculine):
            return surname.removesuffix(masculine) + feminine
    return surname
