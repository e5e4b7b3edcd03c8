"""SequenceFile compression codecs, including LZO.

The public book corpora are LZO-compressed, and their headers reference a codec class that requires a native library
and does not ship with Spark. Spark does bundle a Java codec for the same format, which it uses for ORC, so this module
subclasses that codec under the class name the files expect.
"""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import SparkSession

from gramloom.sources import files
from gramloom.sources.scratch import get_shared_dir

# Codec class names as they appear in SequenceFile headers.
CODECS = {
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
    "snappy": "org.apache.hadoop.io.compress.SnappyCodec",
    "lz4": "org.apache.hadoop.io.compress.Lz4Codec",
    "lzo": "com.hadoop.compression.lzo.LzoCodec",
}

_LZO_SUBCLASS = "package com.hadoop.compression.lzo; public class LzoCodec extends io.airlift.compress.lzo.LzoCodec {}"


def load_codec_class(spark: SparkSession, codec: str):
    """Return the JVM class for a codec in :data:`CODECS`, ensuring that all executors can load it."""
    if codec not in CODECS:
        raise ValueError(f"unknown codec {codec!r}; expected one of {tuple(CODECS)}")
    if codec == "lzo":
        register_lzo_codec(spark)
    return spark._jsc.hadoopConfiguration().getClassByName(CODECS[codec])


def register_lzo_codec(spark: SparkSession) -> None:
    """Enable LZO reads and writes. No-op if already available, e.g. on a cluster with the native codec.

    The class is distributed to current and future executors as a JAR, kept in the shared directory until exit.
    """
    hadoop_conf = spark._jsc.hadoopConfiguration()
    class_name = CODECS["lzo"]
    if hadoop_conf.getClassByNameOrNull(class_name) is not None:
        return
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.setParentClassLoader(hadoop_conf.getClassLoader())
    compiler.cook(_LZO_SUBCLASS)
    with zipfile.ZipFile(jar_buffer := io.BytesIO(), "w") as jar:
        jar.writestr(
            f"{class_name.replace('.', '/')}.class", compiler.getBytecodes()[class_name]
        )

    jar_path = f"{files.create_temp_dir(spark, get_shared_dir(spark))}/gramloom-lzo.jar"
    files.write_side_file(spark, jar_path, jar_buffer.getvalue())
    spark._jsc.addJar(files.qualify_path(spark, jar_path))
    hadoop_conf.setClassLoader(compiler.getClassLoader())
