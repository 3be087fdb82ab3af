"""Per-script lexicons for recognising common personal names and generating synthetic replacements."""

import unicodedata
from collections.abc import Mapping
from typing import NamedTuple

# A given name of unknown gender is replaced with a gender-neutral one.
FEMALE = "female_name"
MALE = "male_name"
GIVEN = "given_name"
FAMILY = "family_name"
NAME_KINDS = (FEMALE, MALE, GIVEN, FAMILY)


class NameLexicon(NamedTuple):
    """Lower-case names and suffixes by name kind, plus syllables, each stored as a space-separated string.

    A family name ending in one of the `inflected` suffixes takes the `feminine` suffix in its feminine form.
    """

    names: Mapping[str, str]
    endings: Mapping[str, str]
    syllables: str
    inflected: tuple[str, ...] = ()
    feminine: str = ""


# Common given and family names, keyed by script (the first word of a letter's Unicode character name).
NAME_LEXICONS = {
    "LATIN": NameLexicon(
        {
            FEMALE: "alice anna barbara carmen claire elena elizabeth emily emma fatima isabel jane jennifer jessica "
            "julia laura linda lucia maria marie mary monika olivia patricia priya sarah sofia sophie susan ursula",
            MALE: "ahmed andrew antonio carlos daniel david george hans jacques james javier john josé joseph juan "
            "klaus luis michael miguel paul pedro peter pierre richard robert stefan thomas william wolfgang",
            GIVEN: "alex andrea camille charlie dominique jamie jordan kim luca morgan robin sam sascha",
            FAMILY: "becker bernard brown davis dubois fernández fischer garcía johnson jones lópez martin miller "
            "moreau müller rossi schmidt smith taylor weber wilson",
        },
        {
            FEMALE: "na ra lia ssa",
            MALE: "no rio mund rik",
            GIVEN: "ni ley ren",
            FAMILY: "son man rez lli ton",
        },
        "ba da fe ga ka le lo ma mi no pa ri sa to va ze",
    ),
    "CYRILLIC": NameLexicon(
        {
            FEMALE: "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
            GIVEN: "валя женя саша слава",
            FAMILY: "волков иванов козлов кузнецов лебедев морозов петров попов смирнов соколов",
        },
        {
            FEMALE: "на ра лия",
            MALE: "мир слав дор",
            GIVEN: "ня ша",
            FAMILY: "нов лев кин",
        },
        "ба ве да зо ка ле ма ми но ра са то",
        inflected=("ов", "ев", "ёв", "ин"),
        feminine="а",
    ),
    "GREEK": NameLexicon(
        {
            FEMALE: "αγγελική βασιλική γεωργία ελένη κατερίνα μαρία σοφία",
            MALE: "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος",
            GIVEN: "άλεξ κρις",
            FAMILY: "αντωνίου βασιλείου γεωργίου δημητρίου ιωάννου νικολάου οικονόμου",
        },
        {FEMALE: "νία ρίνα", MALE: "νός ρής", GIVEN: "νι ρι", FAMILY: "νίου ρίου"},
        "βα δη κα λε μα νι πα ρο τα φι",
    ),
    "CJK": NameLexicon(
        {
            FEMALE: "芳 娜 静 丽 秀英 婷",
            MALE: "伟 强 军 勇 磊 建国",
            GIVEN: "宁 晨 平 华",
            FAMILY: "王 李 张 刘 陈 杨 黄 赵 吴 周",
        },
        {
            FEMALE: "芳 娟 玲 梅",
            MALE: "刚 峰 涛 斌",
            GIVEN: "宁 晨 平",
            FAMILY: "阳 马 方 官",
        },
        "安 春 德 海 嘉 金 明 文 小 志",
    ),
}
# Titles that precede a name, mapped to the kind of given name they imply (None if gender-neutral).
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа госпожа Κυρία κυρία".split(),
        FEMALE,
    ),
    **dict.fromkeys(
        "Mr Herr Herrn Monsieur Señor Господин господин Κύριος κύριος".split(), MALE
    ),
    **dict.fromkeys(("Dr", "Prof")),
}
# Titles that follow a Chinese name.
SUFFIX_TITLES = {"女士": FEMALE, "小姐": FEMALE, "先生": MALE}

# Particles that connect the parts of a name. These are not replaced.
PARTICLES = (
    "al bin da das de del della den der di dos du el ibn la le ten ter van von zu"
)
# Words that are often capitalised next to a name but are not part of it: function words and greetings in English,
# German, French and Spanish, job titles, weekdays and months.
STOP_WORDS = (
    "about after also an and are as ask at because before but by call cc contact dear did for from he hello her hi his "
    "how however if in is it its later meanwhile my no not now of on or our per please regards she since so thank "
    "thanks that the their then there these they this to today was we what when where which while who why with yes "
    "yesterday you your aber als am auch bei danke dem die ein eine er es für hallo ich im liebe lieber mit nach sie "
    "und wir avec bonjour ce cher chère dans elle en et il je les mais merci nous par pour selon un une con gracias "
    "hola las los para pero por según una ceo director judge minister president professor senator monday tuesday "
    "wednesday thursday friday saturday sunday january february july september october november december"
)
# Words that mark a capitalised phrase as a non-person entity, such as an organisation or location.
NON_PERSON_WORDS = (
    "act agency airport association avenida avenue bank blvd boulevard calle center centre church city college "
    "committee commons company corp corporation council county court department foundation gmbh group hospital hotel "
    "inc institute island kingdom licence license llc ltd ministry museum paseo policy republic river road school "
    "service services society software states station street system union university version"
)


def detect_script(word: str) -> str:
    return unicodedata.name(word[0], "LATIN").split()[0]
