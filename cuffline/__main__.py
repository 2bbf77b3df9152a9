from cuffline.cli import main

main()
