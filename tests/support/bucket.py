"""A local file system that, like a bucket, cannot rename folders."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

_FILESYSTEM_JAVA_SOURCE = """
import java.io.IOException;
import java.net.URI;
import org.apache.hadoop.fs.Path;
import org.apache.hadoop.fs.RawLocalFileSystem;

public class Bucket extends RawLocalFileSystem {
    public URI getUri() { return URI.create("bucket:///"); }

    public String getScheme() { return "bucket"; }

    public boolean rename(Path source, Path target) throws IOException {
        if (getFileStatus(source).isDirectory()) throw new IOException("cannot rename a folder");
        return super.rename(source, target);
    }
}
"""


def get_bucket_uri(spark: SparkSession, local_dir: Path) -> str:
    """Register the simulated object store and return a local directory's ``bucket://`` URI.

    The Java class is compiled with Janino, which ships with Spark. Hadoop caches the FileSystem
    instance created here and reuses it for every thread that later requests the scheme.
    """
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(_FILESYSTEM_JAVA_SOURCE)
    hadoop = spark._jvm.org.apache.hadoop
    configuration = hadoop.conf.Configuration()
    configuration.setClassLoader(compiler.getClassLoader())
    configuration.set("fs.bucket.impl", "Bucket")
    hadoop.fs.Path("bucket:///").getFileSystem(configuration)
    return f"bucket://{local_dir}"
