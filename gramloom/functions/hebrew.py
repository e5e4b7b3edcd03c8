"""Word pattern, stop words and text normalization for Hebrew, the default language."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, when

# The 27 letter forms, including final forms, without diacritics or punctuation.
HEBREW_WORD = "[א-ת]+"

# Default stop words: frequent Hebrew words and punctuation marks.
HEBREW_STOP_WORDS = tuple("""
    ״ ׳ של רב פי עם עליו עליהם על עד מן מכל מי מהם מה מ למה לכל לי לו להיות לה לא כן כמה כלי
    כל כי יש ימים יותר יד י זה ז ועל ומי ולא וכן וכל והיא והוא ואם ו הרבה הנה היו היה היא הזה הוא
    דבר ד ג בני בכל בו בה בא את אשר אם אלה אל אך איש אין אחת אחר אחד אז אותו ־ ^ ? ; : 1
    . - * " ! שלשה בעל פני ) גדול שם עלי עולם מקום לעולם לנו להם ישראל יודע זאת השמים הזאת הדברים
    הדבר הבית האמת דברי במקום בהם אמרו אינם אחרי אותם אדם ( חלק שני שכל שאר ש ר פעמים נעשה ן ממנו
    מלא מזה ם לפי ל כמו כבר כ זו ומה ולכל ובין ואין הן היתה הא ה בל בין בזה ב אף אי אותה או אבל א
    """.split())

# Vowel points, cantillation marks, the two directional marks and the byte order mark.
INVISIBLE_MARKS = r"[\u0591-\u05C7\u200E\u200F\uFEFF]"

# Unicode presentation forms, which encode a letter and its diacritics as one precomposed character.
_PRESENTATION_FORMS = "".join(map(chr, range(0xFB1D, 0xFB50)))
_BASE_LETTERS = "".join(
    unicodedata.normalize("NFD", form)[0] for form in _PRESENTATION_FORMS
)


def strip_diacritics(text: Column) -> Column:
    """Remove diacritics from Hebrew text.

    For Hebrew this is equivalent to NFD normalization followed by removing the marks, but needs no Python UDF.
    """
    stripped = regexp_replace(
        translate(text, _PRESENTATION_FORMS, _BASE_LETTERS), INVISIBLE_MARKS, ""
    )
    return when(text.rlike("[^א-ת ]"), stripped).otherwise(text)
